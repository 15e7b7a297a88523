WITH industries AS (
    SELECT industry, sum(used)::BIGINT AS active_seats,
           unnest((SELECT list(contract_tier) FROM tiers)) AS contract_tier
    FROM seat_positions GROUP BY industry
), grid AS (
    SELECT *, if(make_date(year_number, 1, 1) <= today,
                 least(make_date(year_number, 12, 31), today), NULL) AS as_of
    FROM (SELECT *, unnest([2024, 2025, 2026, 2027]) AS year_number, (FROM reporting) AS today
          FROM industries)
), flagged AS (
    SELECT *, year(close_date) = year_number AS closes,
           won AND contract_start_date <= as_of AND as_of < contract_end_date AS live,
           won AND contract_start_date <= today AND today < contract_end_date AS live_now
    FROM grid
    LEFT JOIN (FROM ledger JOIN accounts USING (account_id)) USING (industry, contract_tier)
)
SELECT industry, contract_tier, year_number, count(*) FILTER (closes AND won) AS deals_won,
    (sum(realized_price) FILTER (closes AND won))::DECIMAL(24,2) AS booked_acv,
    (sum(realized_price * win_probability) FILTER (closes AND deal_stage = 'open'))::DECIMAL(30,6)
        AS weighted_forecast,
    count(*) FILTER (closes AND pricing_variant IN ('control', 'test')) AS experiment_opps,
    (sum(mrr) FILTER (live))::DECIMAL(24,2) AS active_mrr,
    if(as_of IS NULL, NULL, count(DISTINCT account_id) FILTER (live)) AS active_customers,
    (sum(contracted_seats) FILTER (live_now))::BIGINT AS live_seats, active_seats
FROM flagged GROUP BY industry, contract_tier, year_number, as_of, active_seats
