WITH quarters AS (
    SELECT contract_tier, quarter::DATE AS quarter_start,
           least(last_day(quarter + INTERVAL 2 MONTH), today) AS as_of_date,
           last_day(as_of_date - INTERVAL 1 MONTH) AS prior_date
    FROM (
        SELECT contract_tier, (FROM reporting) AS today, unnest(generate_series(
            (SELECT date_trunc('quarter', min(signup_date)) FROM accounts),
            (FROM reporting)::TIMESTAMP, INTERVAL 3 MONTH)) AS quarter
        FROM tiers)
), per_account AS (
    SELECT contract_tier, quarter_start, as_of_date, account_id,
           sum(mrr) FILTER (starts <= as_of_date AND as_of_date < ends) AS live,
           sum(mrr) FILTER (starts <= prior_date AND prior_date < ends) AS live_before,
           coalesce(live, 0) AS now, coalesce(live_before, 0) AS earlier
    FROM quarters LEFT JOIN contracts USING (contract_tier)
    GROUP BY contract_tier, quarter_start, as_of_date, account_id
)
SELECT contract_tier, quarter_start, as_of_date, sum(live)::DECIMAL(24,2) AS active_mrr,
       sum(live_before)::DECIMAL(24,2) AS prior_mrr, count(live) AS active_customers,
       sum(if(earlier = 0, now, 0))::DECIMAL(24,2) AS new_mrr,
       sum(if(0 < earlier AND earlier < now, now - earlier, 0))::DECIMAL(24,2) AS expansion_mrr,
       sum(if(0 < now AND now < earlier, now - earlier, 0))::DECIMAL(24,2) AS contraction_mrr,
       sum(if(now = 0, -earlier, 0))::DECIMAL(24,2) AS churned_mrr
FROM per_account GROUP BY ALL
