WITH metered AS (
    SELECT account_id, last_day(recorded_date) AS month_end FROM usage_snapshots
    UNION SELECT account_id, last_day(read_at) FROM valid_readings
), closing_months AS (
    SELECT last_day(unnest(generate_series(
        (SELECT date_trunc('month', min(signup_date)) FROM accounts),
        (SELECT max(month_end)::TIMESTAMP FROM metered), INTERVAL 1 MONTH))) AS month_end
), per_account AS (
    SELECT month_end, account_id, sum(if(merged, 0, mrr)) AS earlier,
           sum(if(merged, mrr, 0)) AS now, bool_or(merged) AS is_customer
    FROM closing_months
    JOIN (SELECT *, false AS merged FROM ledger UNION ALL SELECT *, true FROM merged_ledger)
        ON won AND contract_start_date <= month_end AND month_end < contract_end_date
    GROUP BY ALL
)
SELECT month_end, coalesce(sum(earlier), 0)::DECIMAL(24,2) AS mrr_before,
       coalesce(sum(now), 0)::DECIMAL(24,2) AS mrr_after,
       (mrr_after - mrr_before)::DECIMAL(24,2) AS restatement,
       count(*) FILTER (earlier <> now) AS accounts_restated,
       count(*) FILTER (is_customer) AS customers_after,
       (SELECT count(*) FROM metered WHERE metered.month_end = c.month_end) AS metered_accounts
FROM closing_months c LEFT JOIN per_account USING (month_end)
GROUP BY month_end
