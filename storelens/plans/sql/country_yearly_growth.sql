yearly AS (
    SELECT c.country, CAST(year(i.invoicedate) AS INTEGER) AS year,
           CAST(coalesce(sum(i.total), 0) AS DECIMAL(28, 2)) AS year_total
    FROM fact_invoice i JOIN dim_customer c ON i.customerid = c.customerid
    WHERE c.country IS NOT NULL AND i.invoicedate IS NOT NULL
    GROUP BY c.country, year(i.invoicedate)
)
SELECT country, year, year_total, previous_year_total,
       CASE WHEN previous_year_total <> 0
            THEN CAST((year_total - previous_year_total) * 100 AS DOUBLE) / CAST(previous_year_total AS DOUBLE)
       END AS growth_percentage
FROM (SELECT *, lag(year_total) OVER (PARTITION BY country ORDER BY year) AS previous_year_total FROM yearly)
