WITH expiries AS (
    SELECT account_id, ends AS day, sum(realized_price) AS expiring
    FROM contracts WHERE ends IS NOT NULL GROUP BY ALL
), renewals AS (
    SELECT account_id, starts AS day, sum(realized_price) AS renewed
    FROM contracts WHERE deal_type IN ('renewal', 'upgrade') GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS month_start, region, count(*) AS expiries,
       sum(expiring)::DECIMAL(24,2) AS expiring_acv, count(renewed) AS renewed_expiries,
       coalesce(sum(renewed), 0)::DECIMAL(24,2) AS renewed_acv,
       if(max(last_day(day)) <= (FROM reporting), renewed_acv / expiring_acv, NULL) AS renewal_rate
FROM expiries LEFT JOIN renewals USING (account_id, day) JOIN accounts USING (account_id)
GROUP BY month_start, region
