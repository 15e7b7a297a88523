SELECT date_trunc('hour', s.modified_at) AS hour_start, count(*) AS change_count,
       count(*) FILTER (outcome <> 'valid') AS rejected,
       count(*) FILTER (discount_pct > 0.10) AS needs_approval,
       count(*) FILTER (gross_margin_pct < 0.45) AS below_floor
FROM screened_changes s LEFT JOIN valid_changes USING (change_seq)
GROUP BY ALL
