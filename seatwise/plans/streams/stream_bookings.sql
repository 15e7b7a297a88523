SELECT date_trunc('month', close_date)::DATE AS month_start, contract_tier,
       count(*) FILTER (won) AS deals_won,
       count(*) FILTER (deal_stage = 'closed_lost') AS deals_lost,
       count(*) FILTER (deal_stage = 'open') AS deals_open,
       (sum(realized_price) FILTER (won))::DECIMAL(24,2) AS booked_acv,
       (sum(realized_price * win_probability) FILTER (deal_stage = 'open'))::DECIMAL(30,6)
           AS weighted_forecast
FROM merged_ledger GROUP BY ALL
