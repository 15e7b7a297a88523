SELECT contract_tier, assumed::DOUBLE AS design_elasticity,
       (1 + uplift) * (1 - test_discount) / nullif(1 - control_discount, 0) - 1
           AS planned_price_change,
       design_elasticity * planned_price_change AS planned_quantity_change,
       dp AS observed_price_change, dq AS observed_quantity_change,
       elasticity AS observed_elasticity, elasticity - design_elasticity AS elasticity_error
FROM current_rules LEFT JOIN tier_response USING (contract_tier)
