WITH verdict AS (
    SELECT (FROM warehouse) AND NOT EXISTS (
        FROM rate_cards WHERE is_current EXCEPT FROM rate_cards WHERE COLUMNS(*) IS NOT NULL
    ) AND NOT EXISTS (
        FROM deals ANTI JOIN (FROM rate_cards WHERE is_current) USING (contract_tier)
    ) AS sound
), totals(table_name, row_count, control_total) AS (
    SELECT 'accounts', count(*), sum(employee_count)::DECIMAL(24,2) FROM accounts
    UNION ALL
    SELECT 'tiers', count(*), sum(annual_list_price_per_seat) FROM rate_cards WHERE is_current
    UNION ALL SELECT 'usage_snapshots', count(*), sum(storage_gb) FROM usage_snapshots
    UNION ALL SELECT 'deals', count(*), sum(mrr) FROM ledger
    UNION ALL
    SELECT 'calendar', count(*), sum(day(d))::DECIMAL(24,2)
    FROM generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days(d)
)
SELECT table_name, if((FROM verdict), row_count, 0) AS row_count,
       if((FROM verdict), coalesce(control_total, 0), 0)::DECIMAL(24,2) AS control_total
FROM totals
