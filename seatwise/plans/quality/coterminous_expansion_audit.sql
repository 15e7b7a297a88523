SELECT e.deal_id, e.account_id, count(p.deal_id) AS live_parents,
       CASE WHEN bool_or(p.ends = e.ends) THEN 'aligned'
            WHEN live_parents > 0 THEN 'misaligned' ELSE 'no_parent' END AS finding,
       arg_min(p.deal_id, p.transaction_id) FILTER (p.ends = e.ends) AS parent_deal_id
FROM contracts e
LEFT JOIN (FROM contracts WHERE deal_type <> 'expansion') p
    ON p.account_id = e.account_id AND p.starts <= e.starts AND e.starts < p.ends
WHERE e.deal_type = 'expansion' AND e.starts IS NOT NULL AND e.ends IS NOT NULL
GROUP BY e.deal_id, e.account_id
