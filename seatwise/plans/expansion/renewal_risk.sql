SELECT deal_id, account_id, s.score::DOUBLE AS score,
       churn_rate * least(greatest(1.85 - 1.15 * s.score::DOUBLE, 0.30), 2.6) AS hazard,
       1 - pow(1 - if(hazard > 0.95, 0.95, hazard), contract_term_months / 12) AS churn_probability,
       churn_probability * realized_price AS acv_at_risk,
       s.score >= 1.05 AND t.tier_rank < (SELECT max(tier_rank) FROM tiers) AS upgrade_eligible
FROM live_today
JOIN tiers t USING (contract_tier)
LEFT JOIN current_rules USING (contract_tier)
JOIN (SELECT account_id, score FROM scored WHERE recency = 1) s USING (account_id)
