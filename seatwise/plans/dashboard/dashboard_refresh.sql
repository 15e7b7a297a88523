WITH base AS (
    SELECT account_id, sum(mrr) AS earlier,
           (SELECT coalesce(sum(l.mrr), 0) FROM live_today l WHERE l.account_id = c.account_id)
               AS now
    FROM contracts c
    JOIN reporting ON starts <= today - INTERVAL 12 MONTH AND today - INTERVAL 12 MONTH < ends
    GROUP BY account_id
)
SELECT (FROM reporting) AS as_of_date, count(*) AS deals_won,
    sum(realized_price)::DECIMAL(24,2) AS booked_acv,
    coalesce(sum(gross_margin) / sum(realized_price), 0) AS unit_margin,
    sum(contracted_seats)::BIGINT AS contracted_seats,
    (SELECT sum(mrr) FROM live_today)::DECIMAL(24,2) AS active_mrr,
    (SELECT sum(now) / nullif(sum(earlier), 0) FROM base) AS net_retention,
    (SELECT sum(least(now, earlier)) / nullif(sum(earlier), 0) FROM base) AS gross_retention,
    (SELECT avg((now > 0)::INT) FROM base) AS logo_retention,
    (SELECT sum(realized_price * win_probability) FROM deals WHERE deal_stage = 'open')
        ::DECIMAL(30,6) AS weighted_forecast,
    (SELECT sum(opportunity) FROM seat_positions)::DECIMAL(24,2) AS expansion_acv_opportunity,
    (SELECT count(*) FROM seat_positions WHERE used > bought) AS accounts_over_capacity
FROM contracts
