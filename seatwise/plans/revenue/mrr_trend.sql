SELECT month_end, as_of_date, active_mrr, (12 * active_mrr)::DECIMAL(24,2) AS active_arr,
       active_customers, active_mrr / nullif(active_customers, 0) AS arpa, prior_mrr,
       coalesce(active_mrr - prior_mrr, active_mrr, -prior_mrr)::DECIMAL(24,2) AS net_mrr_change
FROM (
    SELECT month_end, as_of_date, sum(mrr)::DECIMAL(24,2) AS active_mrr,
           count(DISTINCT account_id) AS active_customers
    FROM months LEFT JOIN contracts ON starts <= as_of_date AND as_of_date < ends GROUP BY ALL)
JOIN (
    SELECT month_end, sum(mrr)::DECIMAL(24,2) AS prior_mrr
    FROM months LEFT JOIN contracts ON starts < month_start AND month_start <= ends GROUP BY ALL)
USING (month_end)
