SELECT *, account_count / sum(account_count) OVER () AS account_share,
       opportunity / nullif(sum(opportunity) OVER (), 0) AS opportunity_share
FROM (
    SELECT band::INT AS band, count(*) AS account_count,
           sum(opportunity)::DECIMAL(24,2) AS opportunity
    FROM ranked_candidates GROUP BY ALL)
