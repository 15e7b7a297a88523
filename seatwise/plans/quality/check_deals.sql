SELECT row_id, rule, deal_id
FROM broken_checks JOIN staged_deals USING (row_id)
WHERE table_name = 'staged_deals'
