SELECT row_id, rule, account_id, recorded_date
FROM broken_checks JOIN staged_usage USING (row_id)
WHERE table_name = 'staged_usage'
