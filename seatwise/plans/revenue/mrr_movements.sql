WITH panel AS (
    SELECT a.account_id, month_start, date_trunc('month', signup_date)::DATE AS cohort_month,
           coalesce(sum(c.mrr), 0)::DECIMAL(24,2) AS mrr
    FROM accounts a
    JOIN months ON month_end >= signup_date
    LEFT JOIN contracts c
        ON c.account_id = a.account_id AND starts <= month_end AND month_end < ends
    GROUP BY ALL
)
SELECT *, lag(mrr) OVER past AS prev_mrr,
       CASE WHEN mrr = coalesce(prev_mrr, 0) THEN 'flat'
            WHEN mrr = 0 THEN 'churn'
            WHEN mrr = sum(mrr) OVER past THEN 'new'
            WHEN prev_mrr = 0 THEN 'reactivation'
            WHEN mrr > prev_mrr THEN 'expansion' ELSE 'contraction' END AS movement_type
FROM panel WINDOW past AS (PARTITION BY account_id ORDER BY month_start)
