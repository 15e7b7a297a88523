SELECT pooled.*, elasticity AS stratified_elasticity, naive_elasticity - elasticity AS bias,
       round(naive_elasticity * elasticity, 12) < 0 AS sign_flips
FROM (
    SELECT contract_tier,
           round((sum(rt) / sum(st)) / (sum(rc) / sum(sc)) - 1, 14) AS naive_price_change,
           (sum(st) / sum(nt)) / (sum(sc) / sum(nc)) - 1 AS naive_quantity_change,
           naive_quantity_change / nullif(naive_price_change, 0) AS naive_elasticity
    FROM strata GROUP BY contract_tier HAVING sum(sc) > 0 AND sum(st) > 0
) pooled
LEFT JOIN tier_response USING (contract_tier)
