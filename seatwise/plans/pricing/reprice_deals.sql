WITH planned AS (
    SELECT *, pricing_variant = 'test' AS tested,
           1 + assumed * ((1 + uplift) * (1 - test_discount) / (1 - control_discount) - 1)
               AS response
    FROM ledger JOIN current_rules USING (contract_tier)
    WHERE rate + cost + assumed + uplift + control_discount + test_discount + max_discount
          IS NOT NULL
)
SELECT deal_id,
    if(tested, greatest(round((contracted_seats * response)::DECIMAL(20,8)), 1), contracted_seats)
        ::INT AS new_seats,
    round(new_seats * rate * (1 + if(tested, uplift, 0))::DECIMAL(7,4), 2)::DECIMAL(14,2)
        AS new_list_price,
    round(new_list_price::DECIMAL(20,2) * (1 - least(greatest(discount_pct, 0), max_discount)), 2)
        ::DECIMAL(14,2) AS new_realized_price,
    round(new_seats * cost, 2)::DECIMAL(14,2) AS new_unit_cost,
    (new_realized_price - realized_price)::DECIMAL(14,2) AS acv_change
FROM planned
