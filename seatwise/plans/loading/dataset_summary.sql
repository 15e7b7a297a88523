WITH monthly AS (
    SELECT account_id, date_trunc('month', recorded_date) AS month,
           arg_max(breach, recorded_date) AS breach
    FROM scored GROUP BY ALL
), ready AS (
    SELECT count(*) FROM monthly latest JOIN monthly earlier USING (account_id)
    WHERE latest.month = (SELECT max(month) FROM monthly m WHERE m.account_id = latest.account_id)
      AND earlier.month = latest.month - INTERVAL 1 MONTH AND latest.breach AND earlier.breach
)
SELECT (SELECT count(*) FROM accounts) AS account_count,
       (SELECT count(churn_date) FROM accounts) AS churned_accounts,
       (SELECT count(*) FROM usage_snapshots) AS snapshot_count,
       count(*) AS deal_count,
       count(*) FILTER (won) AS deals_won,
       count(*) FILTER (deal_stage = 'closed_lost') AS deals_lost,
       count(*) FILTER (deal_stage = 'open') AS deals_open,
       (FROM ready) AS ready_accounts,
       (FROM ready) / (SELECT greatest(count(*), 1) FROM accounts WHERE account_status = 'active')
           AS ready_share,
       (SELECT count(*) FROM live_today) AS live_contracts,
       (SELECT coalesce(sum(mrr), 0) FROM live_today)::DECIMAL(24,2) AS active_mrr,
       coalesce(sum(realized_price * win_probability) FILTER (deal_stage = 'open'), 0)
           ::DECIMAL(30,6) AS weighted_open_acv
FROM ledger
