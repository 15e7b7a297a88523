SELECT d::DATE AS date_key, count(deal_id) AS live_contracts,
       sum(contracted_seats)::BIGINT AS live_seats, sum(mrr)::DECIMAL(24,2) AS active_mrr,
       count(DISTINCT account_id) AS active_customers
FROM (SELECT unnest(generate_series(DATE '2024-01-01', today, INTERVAL 1 DAY)) AS d FROM reporting)
LEFT JOIN contracts ON starts <= d AND d < ends
GROUP BY d
