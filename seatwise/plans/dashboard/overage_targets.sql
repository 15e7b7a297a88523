SELECT account_id, company_name, region, current_tier, used / bought AS seat_utilisation,
       excess AS seats_over_contract, opportunity AS expansion_acv_opportunity,
       (sum(opportunity) OVER (PARTITION BY region))::DECIMAL(24,2) AS region_opportunity
FROM seat_positions WHERE excess > 0
