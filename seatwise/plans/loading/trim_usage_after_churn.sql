SELECT usage_snapshots.*
FROM usage_snapshots LEFT JOIN accounts USING (account_id)
WHERE churn_date IS NULL OR recorded_date <= churn_date
