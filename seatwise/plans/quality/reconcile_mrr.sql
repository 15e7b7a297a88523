WITH panel AS (
    SELECT a.account_id, month_end, coalesce(sum(mrr), 0) AS now,
           lag(now, 1, 0) OVER (PARTITION BY a.account_id ORDER BY month_end) AS earlier
    FROM accounts a
    JOIN months ON month_end >= signup_date
    LEFT JOIN contracts c
        ON c.account_id = a.account_id AND starts <= month_end AND month_end < ends
    GROUP BY a.account_id, month_end
), bridge AS (
    SELECT month_end, sum(earlier)::DECIMAL(24,2) AS starting_mrr,
           sum(greatest(now - earlier, 0))::DECIMAL(24,2) AS gained_mrr,
           sum(greatest(earlier - now, 0))::DECIMAL(24,2) AS lost_mrr,
           sum(now)::DECIMAL(24,2) AS cohort_mrr
    FROM panel GROUP BY month_end
), direct AS (
    SELECT month_end, coalesce(sum(mrr), 0)::DECIMAL(24,2) AS ledger_mrr,
           (((coalesce(sum(realized_price), 0) * 100)::BIGINT + 6) // 12) * 0.01 AS twelfth
    FROM months LEFT JOIN contracts ON starts <= month_end AND month_end < ends
    GROUP BY month_end
)
SELECT bridge.*,
       (starting_mrr + gained_mrr - lost_mrr - cohort_mrr)::DECIMAL(24,2) AS bridge_gap,
       ledger_mrr, (ledger_mrr - cohort_mrr)::DECIMAL(24,2) AS ledger_gap,
       (ledger_mrr - twelfth)::DECIMAL(24,2) AS rounding_gap
FROM bridge JOIN direct USING (month_end)
