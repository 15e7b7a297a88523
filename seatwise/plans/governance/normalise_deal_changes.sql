SELECT change_seq, deal_id, deal_stage, win_probability, contract_start_date, contract_end_date,
       outcome
FROM screened_changes
