SELECT 'margin_guard' AS flow, change_seq AS ref_id, 'rejected' AS reason,
       realized_price::DECIMAL(24,2) AS amount
FROM screened_changes WHERE outcome <> 'valid'
UNION ALL
SELECT 'margin_guard', change_seq, 'discount_approval', realized_price
FROM valid_changes WHERE discount_pct > 0.10
UNION ALL
SELECT 'margin_guard', change_seq, 'margin_floor', realized_price
FROM valid_changes WHERE gross_margin_pct < 0.45
UNION ALL
SELECT 'usage_sweep', account_id, 'expansion_proposed', opportunity FROM proposals
