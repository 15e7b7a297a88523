SELECT deal_id, discount_pct, gross_margin, gross_margin_pct, realized_price_per_seat,
       list_price_per_seat, mrr
FROM ledger
