SELECT 'accounts' AS table_name,
       'account_id,company_name,industry,region,employee_count,signup_date,current_tier,'
           || 'account_status,churn_date' AS header,
       count(*) AS row_count, count(*) - count(churn_date) AS null_cells,
       coalesce(sum(length(
           company_name || industry || region || current_tier || account_status
       )), 0)::BIGINT AS text_chars,
       0::BIGINT AS lost_rows
FROM accounts
UNION ALL
SELECT 'tiers',
       'contract_tier,tier_rank,annual_list_price_per_seat,annual_cost_per_seat,included_seats,'
           || 'included_api_calls,included_storage_gb,elasticity_coefficient,'
           || 'test_list_uplift_pct,capacity_threshold_pct,target_gross_margin_pct',
       count(*), 0, coalesce(sum(length(contract_tier)), 0)::BIGINT, 0
FROM tiers
UNION ALL
SELECT 'usage_snapshots', 'account_id,recorded_date,active_seats,api_calls_count,storage_gb',
       count(*), 0, 0, 0
FROM usage_snapshots
UNION ALL
SELECT 'deals',
       'account_id,deal_id,contract_tier,deal_type,deal_stage,pricing_variant,contracted_seats,'
           || 'list_price,realized_price,unit_cost,win_probability,contract_term_months,'
           || 'contract_start_date,contract_end_date,close_date',
       count(*), 2 * count(*) - count(contract_start_date) - count(contract_end_date),
       coalesce(sum(length(
           deal_id || contract_tier || deal_type || deal_stage || pricing_variant
       )), 0)::BIGINT,
       0
FROM deals
