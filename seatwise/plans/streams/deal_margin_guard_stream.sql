SELECT deal_id, account_id, contract_tier, deal_stage, realized_price, win_probability,
       contract_start_date, contract_end_date, discount_pct, gross_margin_pct, mrr, approver,
       gross_margin_pct < 0.45 AS escalate, change_seq
FROM merged_ledger
