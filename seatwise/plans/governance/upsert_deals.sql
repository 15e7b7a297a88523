SELECT account_id, deal_id, contract_tier, deal_type, deal_stage, pricing_variant, contracted_seats,
       list_price, realized_price, unit_cost, win_probability, contract_term_months,
       contract_start_date, contract_end_date, close_date, discount_pct, gross_margin,
       gross_margin_pct, realized_price_per_seat, list_price_per_seat, mrr,
       CASE WHEN NOT from_feed THEN 'kept'
            WHEN deal_id IN (SELECT deal_id FROM deals) THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM merged_ledger
