SELECT deal_id, account_id, contract_tier, realized_price_per_seat,
       annual_list_price_per_seat AS card_price,
       realized_price_per_seat / card_price - 1 AS deviation,
       if(deviation > 0, 'above', 'below') AS direction
FROM ledger JOIN tiers USING (contract_tier)
WHERE realized_price_per_seat NOT BETWEEN 0.65 * card_price AND 1.35 * card_price
