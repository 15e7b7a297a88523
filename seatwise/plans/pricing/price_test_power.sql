-- 0.8416... is the standard normal quantile of the 80% power.
SELECT contract_tier, control_opps, test_opps,
       1 - exp(-(1.96 + 0.8416212335729143) * log_error) AS detectable_decline,
       1.96 * log_error * (1 + dq) / nullif(abs(dp), 0) AS elasticity_margin,
       ceil(control_opps * (elasticity_margin / 0.5) ^ 2)::BIGINT AS control_opps_needed
FROM (
    SELECT contract_tier, sum(nc)::BIGINT AS control_opps, sum(nt)::BIGINT AS test_opps,
           sqrt(sum(w * w * vt / nt) / sum(w * st / nt) ^ 2
                + sum(w * w * vc / nc) / sum(w * sc / nc) ^ 2) AS log_error
    FROM paired_strata GROUP BY contract_tier)
JOIN tier_response USING (contract_tier)
