SELECT date FROM rate_dates ORDER BY date
