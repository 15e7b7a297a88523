WITH cells AS (
    SELECT region, contract_tier, deal_type,
        count(*) FILTER (control) AS nc, count(*) FILTER (NOT control) AS nt,
        count(*) FILTER (control AND won) AS wc, count(*) FILTER (NOT control AND won) AS wt,
        sum(contracted_seats) FILTER (control AND won) AS sc,
        sum(contracted_seats) FILTER (NOT control AND won) AS st,
        sum(realized_price) FILTER (control AND won) AS rc,
        sum(realized_price) FILTER (NOT control AND won) AS rt,
        sum(gross_margin) FILTER (control AND won) AS mc,
        sum(gross_margin) FILTER (NOT control AND won) AS mt
    FROM (SELECT *, pricing_variant = 'control' AS control FROM ledger)
    JOIN accounts USING (account_id)
    WHERE pricing_variant IN ('control', 'test') GROUP BY ALL
)
SELECT region, contract_tier, sum(nc + nt)::BIGINT AS opportunities,
    sum(nc)::BIGINT AS control_opps, sum(nt)::BIGINT AS test_opps,
    sum(wc)::BIGINT AS control_won, sum(wt)::BIGINT AS test_won,
    sum(sc)::BIGINT AS control_seats, sum(st)::BIGINT AS test_seats,
    sum(rc)::DECIMAL(24,2) AS control_acv, sum(rt)::DECIMAL(24,2) AS test_acv,
    sum(mc)::DECIMAL(24,2) AS control_margin, sum(mt)::DECIMAL(24,2) AS test_margin,
    control_acv / control_seats AS control_price_per_seat,
    test_acv / test_seats AS test_price_per_seat,
    control_acv / control_opps AS control_acv_per_opp,
    sum(rt / nt * nc) FILTER (sc * st > 0) / sum(nc) FILTER (sc * st > 0) AS test_acv_per_opp,
    control_margin / control_opps AS control_gm_per_opp,
    sum(mt / nt * nc) FILTER (sc * st > 0) / sum(nc) FILTER (sc * st > 0) AS test_gm_per_opp,
    (test_acv_per_opp - control_acv_per_opp) * control_opps AS acv_uplift,
    (test_gm_per_opp - control_gm_per_opp) * control_opps AS margin_uplift
FROM cells GROUP BY region, contract_tier
