WITH bad AS (
    FROM invalid_rows
    UNION SELECT table_name, row_id FROM shared_keys
    UNION SELECT table_name, row_id FROM dangling_references
), sizes(table_name, staged_name, loaded_rows) AS (
    SELECT 'accounts', 'staged_accounts', count(*) FROM accounts
    UNION ALL SELECT 'tiers', 'staged_tiers', count(*) FROM tiers
    UNION ALL SELECT 'usage_snapshots', 'staged_usage', count(*) FROM usage_snapshots
    UNION ALL SELECT 'deals', 'staged_deals', count(*) FROM deals
), judged AS (
    SELECT table_name, loaded_rows,
        (SELECT count(DISTINCT row_id) FROM staged_cells c WHERE c.table_name = staged_name)
            AS staged_rows,
        (SELECT count(*) FROM bad WHERE bad.table_name = staged_name) AS bad_rows,
        NOT EXISTS (FROM bad) AS replaced
    FROM sizes
)
SELECT table_name, staged_rows, bad_rows, replaced,
       if(replaced, staged_rows, loaded_rows) AS published_rows
FROM judged
