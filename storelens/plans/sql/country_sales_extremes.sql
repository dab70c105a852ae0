totals AS (
    SELECT c.country, CAST(sum(i.total) AS DECIMAL(28, 2)) AS total_sales
    FROM fact_invoice i JOIN dim_customer c ON i.customerid = c.customerid GROUP BY c.country
)
SELECT country, total_sales, category FROM (
    (SELECT country, total_sales, 'Top 5' AS category FROM totals
     ORDER BY total_sales DESC NULLS FIRST, country ASC NULLS LAST LIMIT 5)
    UNION ALL
    (SELECT country, total_sales, 'Bottom 5' FROM totals
     ORDER BY total_sales ASC NULLS LAST, country ASC NULLS LAST LIMIT 5)
) ORDER BY category, total_sales DESC NULLS FIRST
