FROM (
    SELECT 'accounts' AS table_name, account_id AS row_key, account_id FROM accounts
    UNION ALL SELECT 'usage_snapshots', metric_id, account_id FROM usage_snapshots
    UNION ALL SELECT 'deals', transaction_id, account_id FROM deals)
WHERE account_id NOT IN (SELECT account_id FROM accounts WHERE account_status = 'churned')
