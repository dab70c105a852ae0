SELECT i.invoiceid, i.customerid, i.invoicedate, i.total, CAST(r.date AS DATE) AS rate_date, r.rate,
       CAST(i.total * r.rate AS DECIMAL(38, 12)) AS total_ils
FROM fact_invoice i
LEFT JOIN LATERAL (
    SELECT date, rate FROM exchange_rates
    WHERE rate > 0 AND CAST(date AS DATE) <= CAST(i.invoicedate AS DATE)
    ORDER BY date DESC LIMIT 1
) r ON true
