SELECT date, currency, rate FROM exchange_rates
