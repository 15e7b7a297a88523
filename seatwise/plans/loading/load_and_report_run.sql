SELECT 'price_test' AS report, count(DISTINCT contract_tier) + sign(count(*)) AS row_count,
       coalesce(sum(nc), 0)::BIGINT AS control_total
FROM paired_strata
UNION ALL
SELECT 'expansion', count(*), coalesce(sum(bought), 0)::BIGINT FROM candidates
UNION ALL
SELECT 'cohorts', count(DISTINCT (last_day(signup_date), month_end)),
       count(DISTINCT (a.account_id, month_end)) FILTER (mrr > 0)
FROM accounts a
JOIN months ON month_end >= signup_date
LEFT JOIN contracts c ON c.account_id = a.account_id AND starts <= month_end AND month_end < ends
