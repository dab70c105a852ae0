SELECT c.customerid, c.firstname || ' ' || c.lastname AS customer_name,
       CAST(coalesce(sum(i.total), 0) AS DECIMAL(28, 2)) AS total_usd,
       CAST(coalesce(sum(i.total * r.rate), 0) AS DECIMAL(38, 12)) AS total_ils
FROM fact_invoice i
JOIN dim_customer c ON i.customerid = c.customerid
JOIN (SELECT * FROM dim_currency WHERE currency = 'ILS') r ON i.invoicedate = r.date
GROUP BY c.customerid, c.firstname, c.lastname
ORDER BY total_usd DESC, c.customerid LIMIT 5
