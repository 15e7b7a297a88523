SELECT account_id,
       stem || (
           SELECT coalesce(max(try_cast(d.deal_id[length(stem) + 1:] AS BIGINT)), 0) + 1
           FROM (FROM deals WHERE deal_id LIKE 'SWEEP-%') d WHERE starts_with(d.deal_id, stem)
       ) AS deal_id,
       contract_tier, 'expansion' AS deal_type, 'open' AS deal_stage, excess AS contracted_seats,
       opportunity AS list_price, recorded_date AS as_of_date
FROM (SELECT *, 'SWEEP-' || account_id || '-' AS stem FROM proposals)
