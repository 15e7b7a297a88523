SELECT deal_id, discount_pct, gross_margin_pct, approver, gross_margin_pct < 0.45 AS escalate
FROM ledger
