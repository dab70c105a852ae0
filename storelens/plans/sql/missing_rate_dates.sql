SELECT d.date FROM rate_dates d
WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r WHERE r.currency = 'ILS' AND CAST(r.date AS DATE) = d.date)
