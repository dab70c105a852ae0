dated AS (SELECT customerid, invoicedate FROM fact_invoice WHERE invoicedate IS NOT NULL),
firsts AS (
    SELECT year(first) AS year, month(first) AS month, count(*) AS new_customers
    FROM (SELECT customerid, min(invoicedate) AS first FROM dated WHERE customerid IS NOT NULL GROUP BY customerid)
    GROUP BY 1, 2
)
SELECT CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month, a.invoice_count, a.active_customers,
       coalesce(f.new_customers, 0) AS new_customers
FROM (SELECT year(invoicedate) AS year, month(invoicedate) AS month, count(*) AS invoice_count,
             count(DISTINCT customerid) AS active_customers FROM dated GROUP BY 1, 2) a
LEFT JOIN firsts f ON a.year = f.year AND a.month = f.month
ORDER BY 1, 2
