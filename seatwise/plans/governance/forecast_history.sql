WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(modified_at)), max(modified_at), INTERVAL 1 MONTH))) AS month_end
    FROM valid_changes
), states AS (
    FROM month_ends JOIN valid_changes ON modified_at::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, deal_id
        ORDER BY deal_stage = 'open', modified_at DESC, change_seq DESC) = 1
)
SELECT s.month_end, s.contract_tier, count(*) AS open_deals,
       sum(s.realized_price)::DECIMAL(24,2) AS open_acv,
       sum(s.realized_price * s.win_probability)::DECIMAL(30,6) AS weighted_forecast,
       count(*) FILTER (f.won) AS later_won,
       count(*) FILTER (f.deal_stage = 'closed_lost') AS later_lost,
       sum(if(f.won, f.realized_price, 0))::DECIMAL(24,2) AS later_won_acv
FROM states s JOIN states f USING (deal_id)
WHERE s.deal_stage = 'open' AND f.month_end = (SELECT max(month_end) FROM month_ends)
GROUP BY ALL
