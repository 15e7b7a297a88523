WITH sales AS (
    SELECT account_id, count(*) FILTER (won) AS wins,
        avg(won::INT) FILTER (deal_stage <> 'open') AS win_rate,
        (sum(realized_price) FILTER (won))::DECIMAL(24,2) AS booked_acv,
        (sum(gross_margin) FILTER (won))::DECIMAL(24,2) AS gross_margin,
        (sum(realized_price * win_probability) FILTER (deal_stage = 'open'))::DECIMAL(30,6)
            AS weighted_forecast
    FROM ledger GROUP BY account_id
), paying AS (
    SELECT account_id, sum(mrr)::DECIMAL(24,2) AS active_mrr FROM live_today GROUP BY account_id
), paid AS (
    SELECT account_id, sum(mrr)::DECIMAL(24,2) AS year_ago_mrr
    FROM contracts
    JOIN reporting ON starts <= today - INTERVAL 12 MONTH AND today - INTERVAL 12 MONTH < ends
    GROUP BY account_id
)
SELECT account_id, company_name, coalesce(wins, 0) AS deals_won, win_rate, booked_acv, gross_margin,
       weighted_forecast, active_mrr, year_ago_mrr,
       coalesce(active_mrr, 0) / nullif(year_ago_mrr, 0) AS net_retention,
       bought AS live_seats, used AS active_seats, used / bought AS seat_utilisation
FROM seat_positions
LEFT JOIN sales USING (account_id)
LEFT JOIN paying USING (account_id)
LEFT JOIN paid USING (account_id)
