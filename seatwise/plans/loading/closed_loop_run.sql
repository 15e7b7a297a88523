-- Every cycle's tables are worked out afresh from all deliveries so far. A proposal stays open, so
-- an account is proposed only in the first cycle in which it qualifies.
WITH cycles AS (
    SELECT last_day(month) AS cycle_end
    FROM reporting, unnest(generate_series(
        date_trunc('month', today),
        greatest(today::TIMESTAMP, (SELECT max(polled_at) FROM deal_changes),
                 (SELECT max(received_at) FROM meter_readings)),
        INTERVAL 1 MONTH)) AS series(month)
), ledgers AS (
    FROM cycles JOIN deal_versions ON NOT from_feed OR polled_at::DATE <= cycle_end
    QUALIFY row_number() OVER (
        PARTITION BY cycle_end, deal_id
        ORDER BY deal_stage = 'open', from_feed DESC, modified_at DESC, change_seq DESC) = 1
), usages AS (
    FROM (
        SELECT cycle_end, account_id, last_day(read_at) AS recorded_date,
               last(active_seats ORDER BY read_at, reading_id) AS active_seats,
               sum(api_calls_count) AS api_calls_count,
               last(storage_gb ORDER BY read_at, reading_id) AS storage_gb
        FROM cycles JOIN valid_readings ON received_at::DATE <= cycle_end GROUP BY ALL
        UNION ALL BY NAME
        FROM cycles, usage_snapshots)
    QUALIFY row_number() OVER (
        PARTITION BY cycle_end, account_id, recorded_date ORDER BY metric_id NULLS FIRST) = 1
), metered AS (
    SELECT cycle_end, max(recorded_date) AS as_of_date, count(*) AS snapshots,
           sum(api_calls_count)::BIGINT AS api_calls
    FROM usages GROUP BY cycle_end
), books AS (
    SELECT cycle_end, account_id, count(*) AS deals, sum(mrr) FILTER (live) AS mrr,
           sum(contracted_seats) FILTER (live) AS bought,
           sum(realized_price::DECIMAL(24,2) * win_probability) FILTER (deal_stage = 'open')
               AS forecast,
           bool_or(deal_stage = 'open' AND deal_type = 'expansion') AS in_talks
    FROM (
        SELECT *, won AND contract_start_date <= as_of_date AND as_of_date < contract_end_date
               AS live
        FROM ledgers JOIN metered USING (cycle_end))
    GROUP BY ALL
), swept AS (
    FROM (
        SELECT cycle_end, account_id,
            list(round(0.45 * active_seats / bought + 0.30 * (api_calls_count / included_api_calls)
                       + 0.25 * storage_gb / included_storage_gb, 9)
                 >= capacity_threshold_pct::DOUBLE ORDER BY recorded_date) AS breaches,
            last((active_seats - bought)::BIGINT * annual_list_price_per_seat
                 ORDER BY recorded_date) AS offer
        FROM usages JOIN books USING (cycle_end, account_id) JOIN accounts USING (account_id)
        JOIN tiers ON contract_tier = current_tier
        WHERE account_status = 'active' AND NOT in_talks GROUP BY ALL)
    WHERE len(breaches) >= 4 AND breaches[-1] AND breaches[-2] AND offer > 0
    QUALIFY cycle_end = min(cycle_end) OVER (PARTITION BY account_id)
)
SELECT cycle_end, as_of_date, coalesce(deals, 0)::BIGINT AS ledger_deals, snapshots, api_calls,
       coalesce(mrr, 0)::DECIMAL(24,2) AS active_mrr,
       coalesce(forecast, 0)::DECIMAL(30,6) AS weighted_forecast,
       coalesce(offers, 0) AS proposals, coalesce(offered, 0)::DECIMAL(24,2) AS proposed_acv
FROM metered
LEFT JOIN (
    SELECT cycle_end, sum(deals) AS deals, sum(mrr) AS mrr, sum(forecast) AS forecast
    FROM books GROUP BY ALL) USING (cycle_end)
LEFT JOIN (
    SELECT cycle_end, count(*) AS offers, sum(offer) AS offered FROM swept GROUP BY ALL
) USING (cycle_end)
