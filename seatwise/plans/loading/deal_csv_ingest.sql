WITH fields AS (
    SELECT line_id,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){15}') AS complete,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda text: nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '')) AS f,
        [if(regexp_full_match(x, '[+-]?\d+'), x, NULL) FOR x IN f] AS whole,
        [if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)'), x, NULL) FOR x IN f] AS number,
        [if(regexp_full_match(x, '\d{4}-\d\d-\d\d') AND x > '0001', x, NULL) FOR x IN f] AS day
    FROM deal_csv_lines
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'account_id,')
), typed AS (
    SELECT line_id, complete, f, try_cast(whole[1] AS BIGINT) AS account_id, f[2] AS deal_id,
        f[3] AS contract_tier, f[4] AS deal_type, f[5] AS deal_stage, f[6] AS pricing_variant,
        try_cast(whole[7] AS INT) AS contracted_seats,
        try_cast(number[8] AS DECIMAL(14,2)) AS list_price,
        try_cast(number[9] AS DECIMAL(14,2)) AS realized_price,
        try_cast(number[10] AS DECIMAL(14,2)) AS unit_cost,
        try_cast(number[11] AS DECIMAL(5,4)) AS win_probability,
        try_cast(whole[12] AS SMALLINT) AS contract_term_months,
        try_cast(day[13] AS DATE) AS contract_start_date,
        try_cast(day[14] AS DATE) AS contract_end_date,
        try_cast(day[15] AS DATE) AS close_date
    FROM fields
), judged AS (
    SELECT * EXCLUDE (complete, f), if(complete, list_count(f), -1) AS given,
           list_count([UNPACK(COLUMNS(* EXCLUDE (line_id, complete, f))::VARCHAR)]) AS parsed
    FROM typed
)
SELECT line_id, given <> parsed AS malformed,
       if(given <> parsed, NULL, COLUMNS(* EXCLUDE (line_id, given, parsed)))
FROM judged
