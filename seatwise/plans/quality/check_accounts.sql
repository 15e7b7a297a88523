SELECT row_id, rule, account_id
FROM broken_checks JOIN staged_accounts USING (row_id)
WHERE table_name = 'staged_accounts'
