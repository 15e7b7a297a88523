SELECT region, current_tier, sum(used)::BIGINT AS active_seats, sum(bought)::BIGINT AS live_seats,
       active_seats / live_seats AS seat_utilisation,
       greatest(coalesce(active_seats, 0) - coalesce(live_seats, 0), 0) AS seats_over_contract,
       sum(opportunity)::DECIMAL(24,2) AS expansion_acv_opportunity,
       count(*) FILTER (used > bought) AS accounts_over_capacity
FROM seat_positions GROUP BY region, current_tier
