WITH base AS (
    SELECT contract_tier, elasticity_coefficient AS e, sum(contracted_seats) AS base_seats,
           sum(realized_price) AS base_acv, sum(unit_cost) AS base_cost,
           unnest(generate_series(-10, 25))::INT AS price_move_pct
    FROM contracts JOIN tiers USING (contract_tier)
    WHERE deal_type IN ('new_business', 'expansion') AND pricing_variant <> 'test'
    GROUP BY contract_tier, e
)
SELECT contract_tier, price_move_pct, base_seats * q AS seats,
       base_acv * (1 + price_move_pct / 100) * q AS acv, acv - base_cost * q AS gross_margin,
       if(price_move_pct = 0, 0, gross_margin - (base_acv - base_cost)) AS margin_gain,
       row_number() OVER (
           PARTITION BY contract_tier ORDER BY round(gross_margin, 2) DESC, price_move_pct) = 1
           AS is_best
FROM (SELECT *, greatest(0, 1 + e * price_move_pct / 100) AS q FROM base)
