WITH cells AS (
    SELECT contract_tier, industry, deal_type, pricing_variant, count(*) AS n, sum(seats) AS s,
           coalesce(var_samp(seats), 0) AS v, sum(realized_price) FILTER (won) AS r,
           sum(gross_margin) FILTER (won) AS m
    FROM (SELECT *, if(won, contracted_seats, 0) AS seats FROM ledger)
    JOIN accounts USING (account_id) GROUP BY ALL
), moves AS (
    SELECT contract_tier, industry, sum(c.n)::BIGINT AS control_opps, sum(t.n)::BIGINT AS test_opps,
           round(sum(c.s * (t.r / t.s)) / sum(c.r) - 1, 14) AS price_change,
           sum(c.n * t.s / t.n) / sum(c.s) AS volume,
           1.96 * sqrt(sum(c.n * c.v) / sum(c.s) ^ 2
                       + sum(c.n ^ 2 * t.v / t.n) / sum(c.n * t.s / t.n) ^ 2) AS reach,
           sum(t.m / t.n * c.n) / nullif(sum(c.m), 0) - 1 AS margin_uplift
    FROM cells c JOIN cells t USING (contract_tier, industry, deal_type)
    WHERE c.pricing_variant = 'control' AND t.pricing_variant = 'test' AND c.s > 0 AND t.s > 0
    GROUP BY contract_tier, industry
)
SELECT contract_tier, industry, control_opps, test_opps, price_change,
    volume - 1 AS quantity_change, quantity_change / nullif(price_change, 0) AS elasticity,
    (volume * exp(-sign(price_change) * reach) - 1) / nullif(price_change, 0) AS elasticity_ci_lo,
    (volume * exp(sign(price_change) * reach) - 1) / nullif(price_change, 0) AS elasticity_ci_hi,
    CASE WHEN ln(volume) < -reach - 1e-13 THEN 'significant decline'
         WHEN ln(volume) > reach + 1e-13 THEN 'significant increase'
         ELSE 'not significant' END AS volume_effect,
    margin_uplift
FROM moves
