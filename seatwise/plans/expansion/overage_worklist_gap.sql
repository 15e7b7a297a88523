WITH valued AS (
    SELECT CASE WHEN account_status <> 'active' THEN 'not_active'
                WHEN bought IS NULL THEN 'no_live_contract'
                WHEN snapshots < 4 THEN 'short_history'
                WHEN account_id IN (SELECT account_id FROM candidates) THEN 'qualified'
                ELSE 'not_sustained' END AS reason,
           last_date = (FROM reporting) AS is_current,
           (seats - coalesce(bought, 0)) * annual_list_price_per_seat AS worth
    FROM (
        SELECT account_id, count(*) AS snapshots, max(recorded_date) AS last_date,
               arg_max(active_seats, recorded_date) AS seats
        FROM usage_snapshots GROUP BY account_id)
    JOIN accounts USING (account_id)
    JOIN tiers ON contract_tier = current_tier
    LEFT JOIN holdings USING (account_id)
)
SELECT reason, count(*) AS account_count,
       sum(if(is_current, worth, 0))::DECIMAL(24,2) AS dashboard_acv,
       sum(if(reason = 'qualified', worth, 0))::DECIMAL(24,2) AS worklist_acv,
       (dashboard_acv - worklist_acv)::DECIMAL(24,2) AS gap
FROM valued WHERE worth > 0 GROUP BY reason
