WITH rates AS (
    SELECT contract_tier, sum(w * pc) AS control_win_rate, sum(w * pt) AS test_win_rate,
           196 * sqrt(sum(w * w * (pc * (1 - pc) / nc + pt * (1 - pt) / nt))) AS reach,
           sum(w * st / nt) / sum(w * sc / nc) - 1 AS quantity_change
    FROM (SELECT *, wc / nc AS pc, wt / nt AS pt FROM paired_strata) GROUP BY contract_tier
)
SELECT contract_tier, control_win_rate, test_win_rate,
       100 * (test_win_rate - control_win_rate) AS gap_pp,
       gap_pp - reach AS gap_lo_pp, gap_pp + reach AS gap_hi_pp, quantity_change,
       test_win_rate / control_win_rate - 1 AS close_rate_effect,
       (1 + quantity_change) / (1 + close_rate_effect) - 1 AS order_size_effect
FROM rates
