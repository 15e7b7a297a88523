SELECT contract_tier, pricing_variant, approver, count(*) AS deals_won,
       sum(realized_price)::DECIMAL(24,2) AS booked_acv,
       sum(list_price - realized_price)::DECIMAL(24,2) AS discount_given,
       discount_given / sum(list_price) AS discount,
       count(*) FILTER (gross_margin_pct < 0.45) AS below_floor,
       discount_given
           / nullif(sum(discount_given) OVER (PARTITION BY contract_tier, pricing_variant), 0)
           AS share_of_discount
FROM contracts GROUP BY contract_tier, pricing_variant, approver
