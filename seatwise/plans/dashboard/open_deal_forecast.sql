SELECT date_trunc('quarter', close_date)::DATE AS quarter_start, contract_tier,
    (sum(realized_price) FILTER (deal_stage = 'open'))::DECIMAL(24,2) AS open_acv,
    (sum(realized_price * win_probability) FILTER (deal_stage = 'open'))::DECIMAL(30,6)
        AS weighted_forecast,
    avg(win_probability) FILTER (deal_stage = 'open') AS avg_win_probability,
    (sum(realized_price) FILTER (won))::DECIMAL(24,2) AS booked_acv,
    open_acv / booked_acv AS coverage,
    coalesce(booked_acv + weighted_forecast, booked_acv, weighted_forecast)::DECIMAL(30,6)
        AS forecast_acv
FROM ledger GROUP BY quarter_start, contract_tier
