-- Terms that the SQL definitions share. DuckDB divides decimals as doubles, so stored values are
-- rounded in integers: for positive a and b, a / b rounded half up is (2a + b) // 2b.
WITH
reporting AS (SELECT max(recorded_date) AS today FROM usage_snapshots),

-- Every month from the first signup to the reporting date, and the day on which it is read.
months AS (
    SELECT month::DATE AS month_start, last_day(month) AS month_end,
           least(last_day(month), today) AS as_of_date
    FROM reporting, unnest(generate_series(
        (SELECT date_trunc('month', min(signup_date)) FROM accounts), today::TIMESTAMP,
        INTERVAL 1 MONTH)) AS series(month)
),

normalised_changes AS (
    SELECT * REPLACE (
        CASE deal_stage WHEN 'closed_won' THEN 1 WHEN 'closed_lost' THEN 0
             ELSE win_probability END::DECIMAL(5,4) AS win_probability,
        if(deal_stage = 'closed_won', contract_start_date, NULL) AS contract_start_date,
        if(deal_stage = 'closed_won', contract_end_date, NULL) AS contract_end_date)
    FROM (
        SELECT DISTINCT *, lower(trim(crm_stage, ' ')) AS label,
               CASE WHEN label IN ('won', 'lost') THEN 'closed_' || label
                    WHEN label IN ('lead', 'demo', 'proposal', 'negotiation') THEN 'open'
               END AS deal_stage
        FROM deal_changes)
),

-- Raw deals from both sources, each with the list of checks that it breaks.
checked_deals AS (
    SELECT *, list_filter([
        if(contract_tier NOT IN ('Starter', 'Growth', 'Enterprise'), 'tier', NULL),
        if(deal_type NOT IN ('new_business', 'expansion', 'renewal', 'upgrade'), 'type', NULL),
        if(deal_stage NOT IN ('closed_won', 'closed_lost', 'open'), 'stage', NULL),
        if(pricing_variant NOT IN ('control', 'test', 'not_in_test'), 'variant', NULL),
        if(contracted_seats <= 0, 'seats', NULL),
        if(list_price <= 0 OR realized_price <= 0 OR unit_cost < 0, 'prices', NULL),
        if(realized_price > list_price, 'discount', NULL),
        if(win_probability < 0 OR win_probability > 1, 'prob', NULL),
        if(contract_term_months < 1 OR contract_term_months > 60, 'term', NULL),
        if((deal_stage <> 'closed_won' OR dates < 2) AND (deal_stage = 'closed_won' OR dates > 0),
           'contract', NULL),
        if(contract_end_date <= contract_start_date, 'window', NULL),
        if((deal_stage <> 'closed_won' OR win_probability <> 1)
           AND (deal_stage <> 'closed_lost' OR win_probability <> 0) AND deal_stage <> 'open',
           'prob_settled', NULL)
    ], lambda name: name IS NOT NULL) AS broken,
    account_id IS NULL OR deal_id IS NULL OR contract_tier IS NULL OR deal_type IS NULL
        OR deal_stage IS NULL OR pricing_variant IS NULL OR contracted_seats IS NULL
        OR list_price IS NULL OR realized_price IS NULL OR unit_cost IS NULL
        OR win_probability IS NULL OR contract_term_months IS NULL OR close_date IS NULL
        AS incomplete
    FROM (
        SELECT *, (contract_start_date IS NOT NULL)::INT + (contract_end_date IS NOT NULL)::INT
               AS dates
        FROM (FROM staged_deals UNION ALL BY NAME FROM normalised_changes))
),

screened_changes AS (
    SELECT *, CASE
        WHEN deal_stage IS NULL THEN 'unknown_stage'
        WHEN incomplete THEN 'missing_value'
        WHEN len(broken) > 0 THEN 'failed_check'
        WHEN account_id NOT IN (SELECT account_id FROM accounts)
          OR contract_tier NOT IN (SELECT contract_tier FROM tiers) THEN 'unknown_reference'
        ELSE 'valid' END AS outcome
    FROM checked_deals WHERE change_seq IS NOT NULL
),

-- The ledger's rows and the valid changes, with the six derived columns and the approver.
deal_versions AS NOT MATERIALIZED (
    SELECT * EXCLUDE (listed, net, gain),
        try_cast(sign(listed - net) * ((2000000 * abs(listed - net) + listed) // (2 * listed))
                 ::DECIMAL(30,0) * 0.000001 AS DECIMAL(9,6)) AS discount_pct,
        try_cast(realized_price - unit_cost AS DECIMAL(14,2)) AS gross_margin,
        try_cast(sign(gain) * ((2000000 * abs(gain) + net) // (2 * net))
                 ::DECIMAL(30,0) * 0.000001 AS DECIMAL(9,6)) AS gross_margin_pct,
        try_cast(((200 * net + contracted_seats) // (2 * contracted_seats::HUGEINT))
                 ::DECIMAL(30,0) * 0.0001 AS DECIMAL(14,4)) AS realized_price_per_seat,
        try_cast(((200 * listed + contracted_seats) // (2 * contracted_seats::HUGEINT))
                 ::DECIMAL(30,0) * 0.0001 AS DECIMAL(14,4)) AS list_price_per_seat,
        (((net + 6) // 12)::DECIMAL(30,0) * 0.01)::DECIMAL(14,2) AS mrr,
        CASE WHEN discount_pct <= 0.10 THEN 'Account Executive'
             WHEN discount_pct <= 0.20 THEN 'Sales Manager'
             WHEN discount_pct <= 0.30 THEN 'VP Revenue' ELSE 'CFO' END AS approver,
        deal_stage = 'closed_won' AS won
    FROM (
        SELECT *, (list_price * 100)::HUGEINT AS listed, (realized_price * 100)::HUGEINT AS net,
               ((realized_price - unit_cost) * 100)::HUGEINT AS gain
        FROM (
            SELECT *, false AS from_feed FROM deals
            UNION ALL BY NAME
            SELECT * EXCLUDE (row_id, broken, incomplete, dates, outcome), true AS from_feed
            FROM screened_changes WHERE outcome = 'valid'))
),
ledger AS (FROM deal_versions WHERE NOT from_feed),
valid_changes AS (FROM deal_versions WHERE from_feed),
merged_ledger AS (
    FROM deal_versions
    QUALIFY row_number() OVER (
        PARTITION BY deal_id
        ORDER BY deal_stage = 'open', from_feed DESC, modified_at DESC, change_seq DESC) = 1
),
contracts AS (
    SELECT *, contract_start_date AS starts, contract_end_date AS ends FROM ledger WHERE won
),
live_today AS (
    SELECT contracts.* FROM contracts JOIN reporting ON starts <= today AND today < ends
),

-- Both arms of the price test side by side: deals, wins, seats, value, margin and seat variance.
strata AS (
    SELECT contract_tier, deal_type,
        count(*) FILTER (control) AS nc, count(*) FILTER (NOT control) AS nt,
        count(*) FILTER (control AND won) AS wc, count(*) FILTER (NOT control AND won) AS wt,
        sum(seats) FILTER (control) AS sc, sum(seats) FILTER (NOT control) AS st,
        sum(realized_price) FILTER (control AND won) AS rc,
        sum(realized_price) FILTER (NOT control AND won) AS rt,
        sum(gross_margin) FILTER (control AND won) AS mc,
        sum(gross_margin) FILTER (NOT control AND won) AS mt,
        coalesce(var_samp(seats) FILTER (control), 0) AS vc,
        coalesce(var_samp(seats) FILTER (NOT control), 0) AS vt
    FROM (
        SELECT *, pricing_variant = 'control' AS control, if(won, contracted_seats, 0) AS seats
        FROM ledger WHERE pricing_variant IN ('control', 'test'))
    GROUP BY ALL
),
paired_strata AS (
    SELECT *, nc / sum(nc) OVER tier AS w, sc / sum(sc) OVER tier AS seat_weight
    FROM strata WHERE sc > 0 AND st > 0 WINDOW tier AS (PARTITION BY contract_tier)
),
tier_response AS (
    SELECT contract_tier, round(sum(sc * (rt / st)) / sum(rc) - 1, 14) AS dp,
           sum(nc * st / nt) / sum(sc) - 1 AS dq, dq / nullif(dp, 0) AS elasticity
    FROM paired_strata GROUP BY contract_tier
),
first_labelled_deals AS (
    FROM deals WHERE pricing_variant IN ('control', 'test')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY close_date, transaction_id) = 1
),

holdings AS (
    SELECT account_id, count(*) AS live_contracts, sum(realized_price)::DECIMAL(24,2) AS acv,
           sum(contracted_seats)::BIGINT AS bought, avg(discount_pct) AS avg_discount,
           min(ends) AS next_renewal_date
    FROM live_today GROUP BY account_id
),
seat_positions AS (
    SELECT a.*, u.active_seats::BIGINT AS used, bought,
           greatest(coalesce(used, 0) - coalesce(bought, 0), 0) AS excess,
           (excess * annual_list_price_per_seat)::DECIMAL(24,2) AS opportunity
    FROM accounts a
    LEFT JOIN tiers ON contract_tier = current_tier
    LEFT JOIN holdings USING (account_id)
    LEFT JOIN (FROM usage_snapshots WHERE recorded_date = (FROM reporting)) u USING (account_id)
),
-- Snapshots of paying accounts. The score is one exact fraction, rounded to nine places.
scored AS (
    SELECT *, score >= capacity_threshold_pct AS breach, lag(score) OVER past AS previous_score,
           score - lag(score, 3) OVER past AS momentum,
           count(*) OVER (PARTITION BY account_id) AS snapshots,
           row_number() OVER (PARTITION BY account_id ORDER BY recorded_date DESC) AS recency
    FROM (
        SELECT *, active_seats / bought AS seat_ratio,
            api_calls_count / included_api_calls AS api_ratio,
            (storage_gb * 100)::BIGINT / (included_storage_gb * 100)::BIGINT AS storage_ratio,
            (included_storage_gb * 100)::HUGEINT AS pool,
            100 * pool * bought * included_api_calls AS whole,
            45 * pool * active_seats * included_api_calls + 30 * pool * api_calls_count * bought
                + 25 * (storage_gb * 100)::HUGEINT * bought * included_api_calls AS part,
            ((2000000000 * part + whole) // (2 * whole))::DECIMAL(27,0) * 0.000000001 AS score,
            greatest(active_seats - bought, 0) AS excess,
            (excess * annual_list_price_per_seat)::DECIMAL(24,2) AS opportunity
        FROM usage_snapshots JOIN accounts USING (account_id) JOIN holdings USING (account_id)
        JOIN tiers ON contract_tier = current_tier
        WHERE account_status = 'active')
    WINDOW past AS (PARTITION BY account_id ORDER BY recorded_date)
),
candidates AS (
    FROM scored
    WHERE recency = 1 AND snapshots >= 4 AND breach AND previous_score >= capacity_threshold_pct
),
ranked_candidates AS (
    SELECT *, ntile(4) OVER worklist AS band, sum(opportunity) OVER worklist AS running
    FROM (
        SELECT *, nullif(count(*) OVER () - 1, 0) AS others,
            50 * rank() OVER (ORDER BY score) + 25 * rank() OVER (ORDER BY momentum)
                + 25 * rank() OVER (ORDER BY acv) - 100 AS points,
            coalesce((20 * points + others) // (2 * others), 0) / 10 AS readiness
        FROM candidates)
    WINDOW worklist AS (ORDER BY readiness DESC, acv DESC, account_id)
),
proposals AS (
    FROM candidates
    WHERE excess > 0 AND account_id NOT IN (
        SELECT account_id FROM deals WHERE deal_stage = 'open' AND deal_type = 'expansion')
),

valid_readings AS (
    SELECT DISTINCT * FROM meter_readings
    WHERE account_id IN (SELECT account_id FROM accounts)
      AND active_seats >= 0 AND api_calls_count >= 0 AND storage_gb >= 0
),
metered_months AS (
    SELECT account_id, last_day(read_at) AS recorded_date,
           last(active_seats ORDER BY read_at, reading_id) AS active_seats,
           sum(api_calls_count)::BIGINT AS api_calls_count,
           last(storage_gb ORDER BY read_at, reading_id) AS storage_gb,
           count(*) AS readings, max(read_at) AS last_read_at
    FROM valid_readings GROUP BY ALL
),

-- One row per tier of each rulebook revision that is valid JSON; `entry` is the tier's object.
rule_entries AS (
    SELECT revision, is_current, book, tier.key AS contract_tier, tier.value AS entry
    FROM (
        SELECT revision, revision = max(revision) OVER () AS is_current, rules_json::JSON AS book
        FROM rule_books WHERE json_valid(rules_json)),
        json_each(book, '$.tiers') AS tier
),
current_rules AS (
    SELECT contract_tier,
        (entry ->> 'annual_list_price_per_seat')::DECIMAL(14,4) AS rate,
        (entry ->> 'annual_cost_to_serve_per_seat')::DECIMAL(14,4) AS cost,
        (entry ->> 'elasticity_coefficient')::DECIMAL(7,4) AS assumed,
        (entry ->> 'test_list_uplift_pct')::DECIMAL(6,4) AS uplift,
        (entry ->> '$.discount.control_mean_pct')::DECIMAL(6,4) AS control_discount,
        (entry ->> '$.discount.test_mean_pct')::DECIMAL(6,4) AS test_discount,
        (entry ->> '$.discount.max_pct')::DECIMAL(9,6) AS max_discount,
        (entry ->> 'annual_churn_rate')::DOUBLE AS churn_rate
    FROM rule_entries WHERE is_current
),
rate_cards AS (
    SELECT revision, contract_tier, (entry ->> 'rank')::SMALLINT AS tier_rank,
        (entry ->> 'annual_list_price_per_seat')::DECIMAL(12,2) AS annual_list_price_per_seat,
        (entry ->> 'annual_cost_to_serve_per_seat')::DECIMAL(12,2) AS annual_cost_per_seat,
        (entry ->> '$.entitlements.included_seats')::INT AS included_seats,
        (entry ->> '$.entitlements.included_api_calls')::BIGINT AS included_api_calls,
        (entry ->> '$.entitlements.included_storage_gb')::DECIMAL(12,2) AS included_storage_gb,
        (entry ->> 'elasticity_coefficient')::DECIMAL(6,3) AS elasticity_coefficient,
        (entry ->> 'test_list_uplift_pct')::DECIMAL(6,4) AS test_list_uplift_pct,
        (book ->> '$.expansion_rules.capacity_threshold_pct')::DECIMAL(6,4)
            AS capacity_threshold_pct,
        round((1 - annual_cost_per_seat / nullif(annual_list_price_per_seat, 0))::DECIMAL(18,12), 4)
            ::DECIMAL(6,4) AS target_gross_margin_pct,
        is_current
    FROM rule_entries
),

-- What is wrong with the raw batch, by staged table and row.
broken_checks AS (
    FROM (
        SELECT 'staged_accounts' AS table_name, row_id, unnest([
            if(employee_count <= 0, 'employees', NULL),
            if(current_tier NOT IN ('Starter', 'Growth', 'Enterprise'), 'tier', NULL),
            if(account_status NOT IN ('active', 'churned'), 'status', NULL),
            if((account_status = 'churned') = (churn_date IS NULL), 'churn_pair', NULL),
            if(churn_date < signup_date, 'churn_order', NULL)]) AS rule
        FROM staged_accounts
        UNION ALL
        SELECT 'staged_tiers', row_id, unnest([
            if(contract_tier NOT IN ('Starter', 'Growth', 'Enterprise'), 'name', NULL),
            if(annual_list_price_per_seat <= 0 OR annual_cost_per_seat < 0, 'prices', NULL),
            if(capacity_threshold_pct <= 0 OR capacity_threshold_pct > 1, 'capacity', NULL),
            if(included_seats <= 0 OR included_api_calls <= 0 OR included_storage_gb <= 0,
               'entitlement', NULL)])
        FROM staged_tiers
        UNION ALL
        SELECT 'staged_usage', row_id, 'nonneg' FROM staged_usage
        WHERE active_seats < 0 OR api_calls_count < 0 OR storage_gb < 0
        UNION ALL
        SELECT 'staged_deals', row_id, unnest(broken) FROM checked_deals WHERE row_id IS NOT NULL)
    WHERE rule IS NOT NULL
),
staged_cells AS (
    SELECT table_name, row_id, cell.key AS column_name, cell.value ->> '$' AS content
    FROM (
        SELECT 'staged_accounts' AS table_name, row_id, to_json(r) AS cells FROM staged_accounts r
        UNION ALL SELECT 'staged_tiers', row_id, to_json(r) FROM staged_tiers r
        UNION ALL SELECT 'staged_usage', row_id, to_json(r) FROM staged_usage r
        UNION ALL SELECT 'staged_deals', row_id, to_json(r) FROM staged_deals r),
        json_each(cells) AS cell
),
missing_values AS (
    SELECT table_name, row_id, column_name FROM staged_cells
    WHERE content IS NULL
      AND column_name NOT IN ('churn_date', 'contract_start_date', 'contract_end_date')
),
invalid_rows AS (
    SELECT table_name, row_id FROM broken_checks UNION SELECT table_name, row_id FROM missing_values
),
staged_keys AS (
    FROM (
        SELECT table_name, column_name AS key_name, row_id, content FROM staged_cells
        WHERE table_name || '.' || column_name IN (
            'staged_accounts.account_id', 'staged_accounts.company_name',
            'staged_tiers.contract_tier', 'staged_tiers.tier_rank', 'staged_deals.deal_id')
        UNION ALL
        SELECT 'staged_usage', 'account_id,recorded_date', row_id,
               account_id || ' ' || recorded_date
        FROM staged_usage)
    WHERE content IS NOT NULL
),
shared_keys AS (
    SELECT table_name, key_name, row_id, count(*) OVER alike AS copies,
           min(row_id) OVER alike AS first_row_id
    FROM staged_keys WINDOW alike AS (PARTITION BY table_name, key_name, content)
    QUALIFY copies > 1
),
staged_references AS (
    FROM staged_cells
    WHERE table_name IN ('staged_usage', 'staged_deals')
      AND column_name IN ('account_id', 'contract_tier') AND content IS NOT NULL
),
dangling_references AS (
    SELECT table_name, row_id, column_name, content AS missing_value
    FROM staged_references r
    ANTI JOIN staged_keys k ON k.key_name = r.column_name AND k.content = r.content
),
valid_keys AS (FROM staged_keys ANTI JOIN invalid_rows USING (table_name, row_id)),
duplicates AS (
    SELECT DISTINCT table_name, later.row_id
    FROM valid_keys later JOIN valid_keys earlier USING (table_name, key_name, content)
    WHERE earlier.row_id < later.row_id
),
staged_outcomes AS (
    SELECT table_name, row_id, arg_min(outcome, step) AS outcome
    FROM (
        SELECT table_name, row_id, 1 AS step, 'invalid' AS outcome FROM invalid_rows
        UNION ALL SELECT table_name, row_id, 2, 'duplicate' FROM duplicates
        UNION ALL
        SELECT table_name, row_id, 3, 'orphan' FROM staged_references r
        ANTI JOIN (FROM valid_keys ANTI JOIN duplicates USING (table_name, row_id)) k
            ON k.key_name = r.column_name AND k.content = r.content
        UNION ALL SELECT table_name, row_id, 4, 'loaded' FROM staged_cells)
    GROUP BY ALL
),

-- The warehouse tables come from a database that enforced their keys and required columns. Only
-- the rules on optional columns are judged here.
warehouse AS (
    SELECT NOT EXISTS (
        FROM accounts
        WHERE (account_status = 'churned') = (churn_date IS NULL) OR churn_date < signup_date
    ) AND NOT EXISTS (
        FROM ledger
        WHERE won = (contract_start_date IS NULL) OR won = (contract_end_date IS NULL)
           OR contract_end_date <= contract_start_date
    ) AS sound
)
