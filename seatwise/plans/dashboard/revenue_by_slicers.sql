SELECT region, industry, contract_tier, count(*) AS deals_won,
       sum(realized_price)::DECIMAL(24,2) AS booked_acv,
       sum(gross_margin) / sum(realized_price) AS unit_margin,
       sum(realized_price) / sum(contracted_seats) AS realized_price_per_seat,
       sum(list_price - realized_price) / sum(list_price) AS discount
FROM contracts JOIN accounts USING (account_id)
GROUP BY CUBE (region, industry, contract_tier) HAVING count(*) > 0
