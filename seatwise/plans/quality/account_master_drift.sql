WITH implied AS (
    SELECT account_id, last(contract_tier ORDER BY starts, transaction_id) AS ledger_tier,
           if(max(ends) <= (FROM reporting), max(ends), NULL) AS ledger_churn_date
    FROM contracts WHERE starts IS NOT NULL AND ends IS NOT NULL GROUP BY account_id
)
SELECT account_id, current_tier, ledger_tier, account_status,
       if(ledger_churn_date IS NULL, 'active', 'churned') AS ledger_status,
       churn_date, ledger_churn_date
FROM accounts JOIN implied USING (account_id)
WHERE current_tier <> ledger_tier OR account_status <> ledger_status
   OR churn_date IS DISTINCT FROM ledger_churn_date
