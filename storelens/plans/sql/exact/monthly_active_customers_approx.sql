-- Invoices and the exact number of distinct customers per calendar month.
SELECT CAST(year(invoicedate) AS INTEGER) AS year, CAST(month(invoicedate) AS INTEGER) AS month,
       count(*) AS invoice_count, CAST(count(DISTINCT customerid) AS DOUBLE) AS approx_customers
FROM fact_invoice WHERE invoicedate IS NOT NULL GROUP BY 1, 2
