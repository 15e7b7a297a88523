WITH fresh AS (
    FROM valid_changes
    QUALIFY deal_stage <> 'open'
         OR bool_and(deal_stage = 'open')
            OVER (PARTITION BY deal_id ORDER BY modified_at, change_seq)
), marked AS (
    SELECT *, label IS DISTINCT FROM
        lag(label) OVER (PARTITION BY deal_id ORDER BY modified_at, change_seq) AS begins
    FROM fresh
), spells AS (
    SELECT deal_id, spell_no, label AS stage, min(modified_at) AS entered_at,
           count(*) AS change_count,
           last(realized_price ORDER BY modified_at, change_seq) AS realized_price
    FROM (
        SELECT *, (count_if(begins) OVER (PARTITION BY deal_id ORDER BY modified_at, change_seq))
                  ::INT AS spell_no
        FROM marked)
    GROUP BY ALL
)
SELECT deal_id, spell_no, stage, entered_at,
       lead(entered_at) OVER (PARTITION BY deal_id ORDER BY spell_no) AS left_at,
       change_count, realized_price
FROM spells
