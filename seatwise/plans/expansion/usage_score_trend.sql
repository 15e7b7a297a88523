SELECT account_id, recorded_date, seat_ratio, api_ratio, storage_ratio, score::DOUBLE AS score,
       previous_score::DOUBLE AS previous_score, momentum::DOUBLE AS momentum,
       recency AS recency_rank, snapshots AS months_observed
FROM scored
