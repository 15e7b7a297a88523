WITH pooled AS (
    SELECT contract_tier, sum(nc) AS nc, sum(nt) AS nt, sum(wc) AS wc, sum(wt) AS wt,
           sum(mc) / sum(nc) AS control_gm_per_opp
    FROM strata GROUP BY contract_tier
), reweighted AS (
    SELECT contract_tier, sum(w * mt / nt) AS test_gm_per_opp FROM paired_strata GROUP BY ALL
)
SELECT contract_tier, coalesce(nc, 0)::BIGINT AS control_opps, coalesce(nt, 0)::BIGINT AS test_opps,
    dp AS price_change, dq AS quantity_change, elasticity, control_gm_per_opp, test_gm_per_opp,
    round(test_gm_per_opp / nullif(control_gm_per_opp, 0) - 1, 14) AS margin_uplift,
    100 * (wt / greatest(nt, 1) - wc / greatest(nc, 1)) AS win_rate_gap_pp,
    CASE WHEN margin_uplift >= 0.05 THEN 'ADOPT'
         WHEN margin_uplift >= 0 THEN 'ADOPT - marginal'
         WHEN margin_uplift < 0 THEN 'REJECT - margin dilutive'
         ELSE 'No experiment data in context' END AS verdict
FROM tiers
LEFT JOIN pooled USING (contract_tier)
LEFT JOIN reweighted USING (contract_tier)
LEFT JOIN tier_response USING (contract_tier)
