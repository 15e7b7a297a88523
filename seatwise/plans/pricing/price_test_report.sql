WITH means AS (
    SELECT contract_tier, sum(nc)::BIGINT AS control_opps, sum(nt)::BIGINT AS test_opps,
        sum(sc)::BIGINT AS control_seats, sum(st)::BIGINT AS test_seats,
        sum(seat_weight * rc / sc) AS pc, sum(seat_weight * rt / st) AS pt,
        sum(w * sc / nc) AS qc, sum(w * st / nt) AS qt,
        sum(w * mc / nc) AS gc, sum(w * mt / nt) AS gt,
        sum(w * rc / nc) AS control_revenue, sum(w * rt / nt) AS test_revenue,
        sum(w * (wt / nt - wc / nc)) AS win_gap,
        1.96 * sqrt(sum(w * w * vt / nt) / qt / qt + sum(w * w * vc / nc) / qc / qc) AS reach
    FROM paired_strata GROUP BY contract_tier
), unrounded AS (
    SELECT contract_tier, control_opps, test_opps, control_seats, test_seats,
        pc AS control_eur_per_seat, pt AS test_eur_per_seat,
        100 * dp AS pct_price_change, 100 * dq AS pct_quantity_change, elasticity,
        (qt / qc * exp(-sign(dp) * reach) - 1) / nullif(dp, 0) AS elasticity_ci_lo,
        (qt / qc * exp(sign(dp) * reach) - 1) / nullif(dp, 0) AS elasticity_ci_hi,
        elasticity_coefficient AS design_elasticity,
        CASE WHEN ln(qt / qc) < -reach - 1e-13 THEN 'significant decline'
             WHEN ln(qt / qc) > reach + 1e-13 THEN 'significant increase'
             ELSE 'not significant' END AS volume_effect,
        100 * win_gap AS win_rate_gap_pp, gc AS control_gm_per_opp, gt AS test_gm_per_opp,
        100 * gc / control_revenue AS control_gm_pct, 100 * gt / test_revenue AS test_gm_pct,
        CASE WHEN round(gt - gc, 9) < 0 THEN 'REJECT - margin dilutive'
             WHEN round(gt - 1.05 * gc, 9) >= 0 THEN 'ADOPT'
             ELSE 'ADOPT - marginal' END AS recommendation
    FROM means JOIN tier_response USING (contract_tier) JOIN tiers USING (contract_tier)
    UNION ALL BY NAME
    SELECT 'PORTFOLIO' AS contract_tier, sum(COLUMNS('_opps|_seats'))::BIGINT,
        weighted_avg(gc, control_opps) AS control_gm_per_opp,
        weighted_avg(gt, control_opps) AS test_gm_per_opp, 'see per-tier rows' AS recommendation
    FROM means HAVING count(*) > 0
)
SELECT contract_tier, control_opps, test_opps, control_seats, test_seats,
    round(COLUMNS('eur_per_seat')::DECIMAL(30,9), 2)::DOUBLE,
    round(COLUMNS('^pct_')::DECIMAL(30,9), 1)::DOUBLE,
    round(COLUMNS('elasticity')::DECIMAL(30,9), 2)::DOUBLE,
    volume_effect,
    round(win_rate_gap_pp::DECIMAL(30,9), 1)::DOUBLE AS win_rate_gap_pp,
    round(COLUMNS('gm_per_opp')::DECIMAL(30,9), 0)::DOUBLE,
    round((100 * (unrounded.test_gm_per_opp / nullif(unrounded.control_gm_per_opp, 0) - 1))
          ::DECIMAL(30,9), 1)::DOUBLE AS gm_uplift_pct,
    round(COLUMNS('_gm_pct')::DECIMAL(30,9), 1)::DOUBLE,
    recommendation
FROM unrounded
