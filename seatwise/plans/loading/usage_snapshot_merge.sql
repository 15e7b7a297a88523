SELECT account_id, recorded_date,
       coalesce(m.active_seats, u.active_seats) AS active_seats,
       coalesce(m.api_calls_count, u.api_calls_count) AS api_calls_count,
       coalesce(m.storage_gb, u.storage_gb) AS storage_gb,
       CASE WHEN readings IS NULL THEN 'kept'
            WHEN metric_id IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM usage_snapshots u FULL JOIN metered_months m USING (account_id, recorded_date)
