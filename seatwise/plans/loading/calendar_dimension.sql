SELECT d::DATE AS date_key, day(d)::SMALLINT AS day_of_month, month(d)::SMALLINT AS month_number,
       date_trunc('month', d)::DATE AS month_start, last_day(d) AS month_end,
       strftime(d, '%b') AS month_name, quarter(d)::SMALLINT AS quarter_number,
       'Q' || quarter(d) || ' ' || year(d) AS quarter_label, year(d)::SMALLINT AS year_number,
       strftime(d, '%Y-%m') AS year_month, d = last_day(d) AS is_month_end,
       (SELECT count(*) FROM deals WHERE close_date = d) AS deals_closing,
       (SELECT count(*) FROM usage_snapshots WHERE recorded_date = d) AS snapshots
FROM generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days(d)
