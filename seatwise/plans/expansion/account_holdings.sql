SELECT account_id, (FROM reporting) AS as_of_date, live_contracts, acv AS current_acv,
       bought AS contracted_seats, avg_discount, next_renewal_date
FROM holdings
