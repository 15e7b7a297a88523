WITH explained AS (
    SELECT *, greatest(seat_ratio, api_ratio, storage_ratio) AS highest,
        ['seats', 'api_calls', 'storage'][
            list_position([seat_ratio, api_ratio, storage_ratio], highest)] AS binding_constraint,
        list_transform(
            [score::DOUBLE, seat_ratio, api_ratio, storage_ratio, momentum::DOUBLE,
             opportunity / acv, avg_discount],
            lambda share: round((100 * share)::DECIMAL(30,10), 1)::DOUBLE) AS pct
    FROM ranked_candidates
)
SELECT account_id, company_name, industry, region, e.contract_tier, recorded_date AS as_of_date,
    readiness AS expansion_readiness_index,
    ['P1 - contact this week', 'P2 - this quarter', 'P3 - monitor', 'P4 - watchlist'][band]
        AS priority_band,
    rank() OVER (PARTITION BY region ORDER BY readiness DESC) AS rank_in_region,
    binding_constraint, pct[1] AS utilisation_pct, pct[2] AS seat_utilisation_pct,
    pct[3] AS api_utilisation_pct, pct[4] AS storage_utilisation_pct, pct[5] AS momentum_qoq_pp,
    active_seats::BIGINT AS active_seats, bought AS contracted_seats,
    excess AS seats_over_contracted, round(acv)::BIGINT AS current_acv,
    opportunity AS expansion_acv_opportunity, pct[6] AS uplift_on_current_acv_pct,
    pct[7] AS avg_discount_pct, next_renewal_date,
    coalesce(
        if(active_seats > e.included_seats, 'UPGRADE to ' || above.contract_tier, NULL),
        if(excess > 0, 'SEAT EXPANSION', NULL),
        if(highest >= 1, 'CAPACITY OVERAGE - ' || binding_constraint, NULL),
        'PROACTIVE - approaching capacity') AS recommended_action,
    round(running)::BIGINT AS cumulative_acv_opportunity
FROM explained e LEFT JOIN tiers above ON above.tier_rank = e.tier_rank + 1
