SELECT cells.*, w IS NOT NULL AS paired, w AS opportunity_weight, seat_weight
FROM (
    SELECT contract_tier, deal_type, pricing_variant, count(*) AS opportunities,
           count(*) FILTER (won) AS wins, sum(if(won, contracted_seats, 0))::BIGINT AS seats,
           sum(if(won, realized_price, 0))::DECIMAL(24,2) AS revenue,
           sum(if(won, realized_price - unit_cost, 0))::DECIMAL(24,2) AS gross_margin,
           avg(if(won, contracted_seats, 0)) AS seat_mean,
           coalesce(var_samp(if(won, contracted_seats, 0)), 0) AS seat_var
    FROM ledger WHERE pricing_variant IN ('control', 'test') GROUP BY ALL
) cells
LEFT JOIN paired_strata USING (contract_tier, deal_type)
