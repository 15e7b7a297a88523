WITH per_account AS (
    SELECT month_end, account_id,
           sum(if(starts <= as_of_date AND as_of_date < ends, mrr, 0)) AS now,
           sum(if(starts < month_start AND month_start <= ends, mrr, 0)) AS earlier
    FROM months LEFT JOIN contracts ON starts <= month_end AND month_start <= ends GROUP BY ALL
)
SELECT month_end, sum(if(earlier = 0, now, 0))::DECIMAL(24,2) AS new_mrr,
       sum(if(0 < earlier AND earlier < now, now - earlier, 0))::DECIMAL(24,2) AS expansion_mrr,
       sum(if(0 < now AND now < earlier, now - earlier, 0))::DECIMAL(24,2) AS contraction_mrr,
       sum(if(now = 0, -earlier, 0))::DECIMAL(24,2) AS churned_mrr
FROM per_account GROUP BY month_end
