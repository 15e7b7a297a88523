SELECT first_seq AS change_seq, deal_id, modified_at, first_polled_at, deliveries,
       first_polled_at > modified_at + INTERVAL 1 HOUR AS late
FROM (
    SELECT * EXCLUDE (change_seq, polled_at), min(change_seq) AS first_seq,
           min(polled_at) AS first_polled_at, count(DISTINCT change_seq) AS deliveries
    FROM deal_changes GROUP BY ALL)
