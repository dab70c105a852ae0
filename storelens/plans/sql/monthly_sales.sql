SELECT CAST(year(invoicedate) AS INTEGER) AS year, CAST(month(invoicedate) AS INTEGER) AS month,
       CAST(coalesce(sum(total), 0) AS DECIMAL(28, 2)) AS monthly_sales
FROM fact_invoice WHERE invoicedate IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
