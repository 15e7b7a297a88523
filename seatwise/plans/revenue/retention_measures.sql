WITH readings AS (
    SELECT least(last_day(month), today) AS as_of_date,
           (as_of_date - INTERVAL 12 MONTH)::DATE AS prior_date
    FROM reporting, unnest(generate_series(
        (SELECT date_trunc('month', min(starts)) FROM contracts), today::TIMESTAMP,
        INTERVAL 1 MONTH)) AS series(month)
), per_account AS (
    SELECT as_of_date, prior_date, account_id,
           sum(mrr) FILTER (starts <= prior_date AND prior_date < ends) AS earlier,
           sum(if(starts <= as_of_date AND as_of_date < ends, mrr, 0)) AS now
    FROM readings JOIN contracts ON starts <= as_of_date GROUP BY ALL
)
SELECT as_of_date, region, prior_date, count(*) AS base_accounts,
       sum(earlier)::DECIMAL(24,2) AS prior_mrr, sum(now)::DECIMAL(24,2) AS current_mrr,
       sum(now) / nullif(sum(earlier), 0) AS net_retention,
       sum(least(now, earlier)) / nullif(sum(earlier), 0) AS gross_retention,
       count(*) FILTER (now > 0) / count(*) AS logo_retention
FROM per_account JOIN accounts USING (account_id)
WHERE earlier IS NOT NULL GROUP BY ALL
