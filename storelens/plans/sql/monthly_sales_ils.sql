SELECT CAST(year(i.invoicedate) AS INTEGER) AS year, CAST(month(i.invoicedate) AS INTEGER) AS month,
       CAST(coalesce(sum(i.total), 0) AS DECIMAL(28, 2)) AS monthly_sales,
       CAST(coalesce(sum(CASE WHEN r.rate IS NOT NULL THEN i.total END), 0) AS DECIMAL(28, 2)) AS converted_usd,
       CAST(coalesce(sum(i.total * r.rate), 0) AS DECIMAL(38, 12)) AS monthly_sales_ils,
       count(*) FILTER (WHERE r.rate IS NULL) AS unconverted_invoices
FROM fact_invoice i
LEFT JOIN (SELECT CAST(date AS DATE) AS day, rate FROM exchange_rates WHERE currency = 'ILS') r
  ON CAST(i.invoicedate AS DATE) = r.day
WHERE i.invoicedate IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
