WITH expiries AS (
    SELECT *, coalesce(ends <= (SELECT max(recorded_date) FROM later_usage), false) AS due,
           EXISTS (
               FROM later_deals next
               WHERE next.account_id = e.account_id AND next.contract_start_date = e.ends
                 AND next.deal_stage = 'closed_won' AND next.deal_type IN ('renewal', 'upgrade')
           ) AS renewed
    FROM (
        SELECT account_id, contract_tier, deal_type, pricing_variant = 'control' AS control,
               contract_end_date AS ends, sum(realized_price) AS acv
        FROM later_deals
        WHERE deal_stage = 'closed_won' AND pricing_variant IN ('control', 'test')
          AND contract_end_date IS NOT NULL
        GROUP BY ALL) e
), paired AS (
    SELECT *, nc / sum(nc) OVER (PARTITION BY contract_tier) AS w
    FROM (
        SELECT contract_tier, deal_type,
               count(*) FILTER (control) AS nc, avg(renewed::INT) FILTER (control) AS pc,
               count(*) FILTER (NOT control) AS nt, avg(renewed::INT) FILTER (NOT control) AS pt
        FROM expiries WHERE due GROUP BY ALL HAVING nc > 0 AND nt > 0)
), rates AS (
    SELECT contract_tier, sum(w * pc) AS control_renewal_rate, sum(w * pt) AS test_renewal_rate,
           100 * (test_renewal_rate - control_renewal_rate) AS gap_pp,
           196 * sqrt(sum(w * w * (pc * (1 - pc) / nc + pt * (1 - pt) / nt))) AS margin
    FROM paired GROUP BY contract_tier
), totals AS (
    SELECT contract_tier,
        count(*) FILTER (control AND due) AS control_due,
        count(*) FILTER (NOT control AND due) AS test_due,
        count(*) FILTER (control AND NOT due) AS control_pending,
        count(*) FILTER (NOT control AND NOT due) AS test_pending,
        count(*) FILTER (control AND due AND renewed) AS control_renewed,
        count(*) FILTER (NOT control AND due AND renewed) AS test_renewed,
        sum(if(control AND due, acv, 0))::DECIMAL(24,2) AS control_due_acv,
        sum(if(NOT control AND due, acv, 0))::DECIMAL(24,2) AS test_due_acv,
        sum(if(control AND due AND NOT renewed, acv, 0))::DECIMAL(24,2) AS control_lost_acv,
        sum(if(NOT control AND due AND NOT renewed, acv, 0))::DECIMAL(24,2) AS test_lost_acv
    FROM expiries GROUP BY contract_tier
)
SELECT * EXCLUDE (margin), gap_pp - margin AS gap_lo_pp, gap_pp + margin AS gap_hi_pp
FROM totals LEFT JOIN rates USING (contract_tier)
