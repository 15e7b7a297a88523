SELECT deal_id, account_id, account_arm, eligible, variant AS pricing_variant,
       variant <> stored AS relabelled
FROM (
    SELECT d.deal_id, account_id, f.pricing_variant AS account_arm, d.pricing_variant AS stored,
           d.close_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
               AND d.deal_type IN ('new_business', 'expansion') AS eligible,
           if(eligible AND account_arm IS NOT NULL, account_arm, 'not_in_test') AS variant
    FROM deals d LEFT JOIN first_labelled_deals f USING (account_id))
