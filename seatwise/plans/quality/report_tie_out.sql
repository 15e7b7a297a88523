WITH responses AS (
    SELECT unnest(['price_change', 'quantity_change', 'elasticity']) AS figure, contract_tier,
           unnest([dp, dq, elasticity]) AS response
    FROM tier_response
)
SELECT figure, contract_tier AS scope, response AS reported, response AS measured,
       0::DOUBLE AS explained, reported + explained = measured AS agree
FROM responses WHERE response IS NOT NULL
UNION ALL
SELECT 'mrr', month_end::VARCHAR,
       coalesce(sum(mrr) FILTER (signup_date <= month_end), 0)::DOUBLE AS reported,
       coalesce(sum(mrr), 0)::DOUBLE AS measured,
       coalesce(sum(mrr) FILTER (signup_date > month_end), 0)::DOUBLE AS explained,
       abs(reported + explained - measured) < 0.001
FROM months
LEFT JOIN (FROM contracts JOIN accounts USING (account_id))
    ON starts <= month_end AND month_end < ends
WHERE month_end = as_of_date GROUP BY month_end
