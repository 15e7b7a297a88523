WITH panel AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
           datediff('month', signup_date, month_end)::INT AS month_index,
           coalesce(sum(mrr), 0) AS now, lag(now, 1, 0) OVER past AS earlier,
           now = sum(now) OVER past AS never_paid_before
    FROM accounts a
    JOIN months ON month_end >= signup_date
    LEFT JOIN contracts c
        ON c.account_id = a.account_id AND starts <= month_end AND month_end < ends
    GROUP BY a.account_id, signup_date, month_end
    WINDOW past AS (PARTITION BY a.account_id ORDER BY month_end)
), bridge AS (
    SELECT cohort_month, month_index, count(*) AS cohort_accounts,
           count(*) FILTER (now > 0) AS active_accounts,
           count(*) FILTER (now = 0 AND earlier > 0) AS churned_accounts,
           sum(earlier) AS opening, sum(now) AS closing,
           sum(if(never_paid_before, now, 0)) AS landed,
           sum(if(now > earlier AND NOT never_paid_before, now - earlier, 0)) AS grown,
           sum(if(now < earlier AND now > 0, now - earlier, 0)) AS shrunk,
           sum(if(now = 0, -earlier, 0)) AS gone
    FROM panel GROUP BY ALL
), rates AS (
    SELECT *, -sum(gone) OVER past AS gone_so_far, list_transform([
        (opening + grown + shrunk + gone) / nullif(opening, 0),
        (opening + shrunk + gone) / nullif(opening, 0),
        closing / nullif(lag(closing, 12) OVER past, 0),
        closing / nullif(first(closing) OVER past, 0),
        active_accounts / nullif(first(active_accounts) OVER past, 0)
    ], lambda share: round((100 * share)::DECIMAL(30,11), 1)::DOUBLE) AS pct
    FROM bridge WINDOW past AS (PARTITION BY cohort_month ORDER BY month_index)
)
SELECT cohort_month, month_index, cohort_accounts, active_accounts, churned_accounts,
       round(opening)::BIGINT AS starting_mrr, round(landed)::BIGINT AS new_mrr,
       round(grown)::BIGINT AS expansion_mrr, round(shrunk)::BIGINT AS contraction_mrr,
       round(gone)::BIGINT AS churned_mrr, round(closing)::BIGINT AS ending_mrr,
       pct[1] AS nrr_mom_pct, pct[2] AS grr_mom_pct, pct[3] AS nrr_ttm_pct,
       pct[4] AS mrr_retention_vs_m0_pct, pct[5] AS logo_retention_vs_m0_pct,
       round((closing / nullif(active_accounts, 0))::DECIMAL(30,9))::BIGINT AS arpa,
       round(gone_so_far)::BIGINT AS cumulative_churned_mrr
FROM rates
