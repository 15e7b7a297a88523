SELECT row_id, rule, contract_tier
FROM broken_checks JOIN staged_tiers USING (row_id)
WHERE table_name = 'staged_tiers'
