WITH cases AS (
    SELECT u.account_id, recorded_date AS month_end,
           last_day(recorded_date + INTERVAL 3 MONTH) AS horizon, sum(contracted_seats) AS bought,
           last(contract_tier ORDER BY starts, transaction_id) AS contract_tier
    FROM usage_snapshots u
    JOIN contracts c
        ON c.account_id = u.account_id AND starts <= recorded_date AND recorded_date < ends
    WHERE recorded_date = last_day(recorded_date) AND horizon <= (FROM reporting)
    GROUP BY ALL
), judged AS (
    SELECT c.account_id, month_end, horizon, contract_tier,
        list(round(0.45 * active_seats / bought + 0.30 * (api_calls_count / included_api_calls)
                   + 0.25 * storage_gb / included_storage_gb, 9) >= capacity_threshold_pct::DOUBLE
             ORDER BY recorded_date) AS breaches
    FROM cases c LEFT JOIN tiers USING (contract_tier)
    JOIN usage_snapshots u ON u.account_id = c.account_id AND recorded_date <= month_end
    GROUP BY ALL
), outcomes AS (
    SELECT *, coalesce(len(breaches) >= 4 AND breaches[-1] AND breaches[-2], false) AS ready,
        (SELECT sum(realized_price) FROM contracts d
         WHERE d.account_id = j.account_id AND deal_type IN ('expansion', 'upgrade')
           AND close_date > month_end AND close_date <= horizon) AS bought_more
    FROM judged j
)
SELECT month_end, contract_tier, ready, count(*) AS accounts, count(bought_more) AS expanded,
       coalesce(sum(bought_more), 0)::DECIMAL(24,2) AS won_acv,
       count(bought_more) / count(*) AS expansion_rate
FROM outcomes GROUP BY ALL
