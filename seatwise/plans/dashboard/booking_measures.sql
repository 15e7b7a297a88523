SELECT month_start, region, deal_count, deals_won, deals_lost, deals_open,
    deals_won / nullif(deals_won + deals_lost, 0) AS win_rate,
    acv AS booked_acv, listed AS booked_list_value, cost AS cost_to_serve,
    (acv - cost)::DECIMAL(24,2) AS gross_margin, coalesce((acv - cost) / acv, 0) AS unit_margin,
    seats AS contracted_seats, acv / seats AS realized_price_per_seat,
    listed / seats AS list_price_per_seat, coalesce((listed - acv) / listed, 0) AS discount,
    acv / deals_won AS average_deal_size,
    acv / seats / (SELECT avg(annual_list_price_per_seat) FROM tiers) - 1 AS price_vs_card
FROM (
    SELECT date_trunc('month', close_date)::DATE AS month_start, region, count(*) AS deal_count,
        count(*) FILTER (won) AS deals_won,
        count(*) FILTER (deal_stage = 'closed_lost') AS deals_lost,
        count(*) FILTER (deal_stage = 'open') AS deals_open,
        (sum(realized_price) FILTER (won))::DECIMAL(24,2) AS acv,
        (sum(list_price) FILTER (won))::DECIMAL(24,2) AS listed,
        (sum(unit_cost) FILTER (won))::DECIMAL(24,2) AS cost,
        (sum(contracted_seats) FILTER (won))::BIGINT AS seats
    FROM ledger JOIN accounts USING (account_id) GROUP BY ALL)
