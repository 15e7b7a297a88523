WITH listed AS (
    SELECT contract_tier, deal_type,
           sum(list_price) FILTER (pricing_variant = 'control') AS lc,
           sum(list_price) FILTER (pricing_variant = 'test') AS lt
    FROM contracts GROUP BY ALL
)
SELECT contract_tier, sum(mc)::DOUBLE AS legacy_margin,
       sum(mc * (st * nc / nt / sc - 1)) AS from_volume,
       sum(nc / nt * rc * (lt / lc - st / sc)) AS from_list_price,
       sum(nc / nt * (rt - lt * (rc / lc))) AS from_discount,
       sum(nc / nt * st * round((rc - mc) / sc - (rt - mt) / st, 12)) AS from_cost,
       sum(nc / nt * mt) AS raised_margin
FROM paired_strata JOIN listed USING (contract_tier, deal_type)
GROUP BY contract_tier
