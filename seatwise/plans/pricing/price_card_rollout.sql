WITH outcomes AS (
    SELECT contract_tier, unnest(['legacy', 'blanket', 'differentiated']) AS scenario,
           [sum(sc)::DOUBLE, sum(rc)::DOUBLE, sum(mc)::DOUBLE] AS kept,
           [sum(st / nt * nc), sum(rt / nt * nc), sum(mt / nt * nc)] AS lifted
    FROM paired_strata GROUP BY contract_tier
)
SELECT scenario, contract_tier,
       scenario = 'blanket' OR (scenario = 'differentiated' AND round(lifted[3] - kept[3], 7) >= 0)
           AS raised,
       if(raised, lifted, kept)[1] AS seats, if(raised, lifted, kept)[2] AS acv,
       if(raised, lifted, kept)[3] AS gross_margin, gross_margin - kept[3] AS margin_gain
FROM outcomes
