SELECT * FROM dim_currency
