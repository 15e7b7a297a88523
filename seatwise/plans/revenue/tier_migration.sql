WITH observed AS (
    SELECT account_id, contract_tier AS entry_tier, last_day(month) AS day,
           date_diff('month', starts, month)::INT AS month_index
    FROM (
        FROM contracts WHERE starts IS NOT NULL AND ends IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY starts, transaction_id) = 1),
        reporting,
        unnest(generate_series(date_trunc('month', starts), today::TIMESTAMP, INTERVAL 1 MONTH))
            AS series(month)
    WHERE last_day(month) <= today
), held AS (
    SELECT o.account_id, entry_tier, month_index, coalesce(sum(mrr), 0) AS mrr,
           coalesce(last(contract_tier ORDER BY starts, transaction_id), 'none') AS held_tier
    FROM observed o
    LEFT JOIN contracts c ON c.account_id = o.account_id AND starts <= day AND day < ends
    GROUP BY ALL
)
SELECT entry_tier, month_index, held_tier, count(*) AS accounts, sum(mrr)::DECIMAL(24,2) AS mrr,
       count(*) / sum(count(*)) OVER (PARTITION BY entry_tier, month_index) AS share
FROM held GROUP BY entry_tier, month_index, held_tier
