SELECT * FROM metered_months
