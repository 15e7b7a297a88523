FROM (
    SELECT deal_id, unnest([
        if(labelled AND NOT in_window, 'outside_window', NULL),
        if(labelled AND NOT right_type, 'ineligible_type', NULL),
        if(labelled AND deal_stage = 'open', 'still_open', NULL),
        if(labelled AND arms = 2, 'two_price_cards', NULL),
        if(NOT labelled AND in_window AND right_type AND arms > 0, 'missed_exposure', NULL)
    ]) AS finding, account_id, pricing_variant
    FROM (
        SELECT *, pricing_variant IN ('control', 'test') AS labelled,
            close_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' AS in_window,
            deal_type IN ('new_business', 'expansion') AS right_type,
            count(DISTINCT if(labelled, pricing_variant, NULL))
                OVER (PARTITION BY account_id) AS arms
        FROM deals))
WHERE finding IS NOT NULL
