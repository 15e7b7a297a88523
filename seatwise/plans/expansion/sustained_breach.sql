WITH monthly AS (
    SELECT account_id, date_trunc('month', recorded_date)::DATE AS month_start,
           arg_max(breach, recorded_date) AS breach
    FROM scored GROUP BY ALL
), runs AS (
    SELECT *, 12 * year(month_start) + month(month_start)
        - row_number() OVER (PARTITION BY account_id, breach ORDER BY month_start) AS run
    FROM monthly
)
SELECT account_id, month_start, breach,
       if(breach, row_number() OVER (PARTITION BY account_id, breach, run ORDER BY month_start), 0)
           ::INT AS months_running,
       months_running >= 2 AS sustained
FROM runs
