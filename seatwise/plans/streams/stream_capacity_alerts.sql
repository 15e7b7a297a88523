SELECT account_id, later.recorded_date, later.score::DOUBLE AS score,
       earlier.score::DOUBLE AS previous_score, later.excess AS seats_over_contracted
FROM scored later JOIN scored earlier USING (account_id)
WHERE later.breach AND earlier.breach AND later.recorded_date = last_day(later.recorded_date)
  AND earlier.recorded_date = last_day(later.recorded_date - INTERVAL 1 MONTH)
