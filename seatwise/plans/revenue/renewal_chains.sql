WITH RECURSIVE base AS (
    FROM contracts WHERE deal_type <> 'expansion' AND starts < ends
), links AS (
    SELECT c.deal_id, c.account_id, c.starts, c.realized_price / c.contracted_seats AS seat_price,
           arg_min(p.deal_id, p.transaction_id) FILTER (c.deal_type IN ('renewal', 'upgrade'))
               AS previous_deal_id
    FROM base c LEFT JOIN base p ON p.account_id = c.account_id AND p.ends = c.starts
    GROUP BY ALL
), chains AS (
    SELECT *, deal_id AS root_deal_id, 0 AS depth, starts AS chain_start, seat_price AS root_price
    FROM links WHERE previous_deal_id IS NULL
    UNION ALL
    SELECT links.*, root_deal_id, depth + 1, chain_start, root_price
    FROM links JOIN chains ON links.previous_deal_id = chains.deal_id
)
SELECT deal_id, account_id, previous_deal_id, root_deal_id, depth, chain_start,
       seat_price / nullif(root_price, 0) AS price_index
FROM chains
