WITH members AS (
    SELECT f.contract_tier, f.pricing_variant = 'test' AS tested,
        unnest(['employee_count', 'signup_month', 'baseline_seats']) AS covariate,
        unnest([employee_count, 12 * (year(signup_date) - 2024) + month(signup_date),
                coalesce(baseline, 0)]) AS x
    FROM first_labelled_deals f
    JOIN accounts USING (account_id)
    LEFT JOIN (
        SELECT account_id, first(contracted_seats ORDER BY close_date, transaction_id) AS baseline
        FROM deals WHERE deal_type = 'new_business' GROUP BY account_id) USING (account_id)
)
SELECT contract_tier, covariate,
       count(*) FILTER (NOT tested) AS control_accounts, count(*) FILTER (tested) AS test_accounts,
       avg(x) FILTER (NOT tested) AS control_mean, avg(x) FILTER (tested) AS test_mean,
       (test_mean - control_mean)
           / nullif(sqrt((var_samp(x) FILTER (tested) + var_samp(x) FILTER (NOT tested)) / 2), 0)
           AS std_difference
FROM members GROUP BY contract_tier, covariate
