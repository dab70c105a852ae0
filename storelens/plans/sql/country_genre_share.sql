sales AS (
    SELECT c.country, t.genre_name, sum(l.quantity * l.unitprice) AS sales
    FROM fact_invoiceline l
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_customer c ON i.customerid = c.customerid
    JOIN dim_track t ON l.trackid = t.track_id
    GROUP BY c.country, t.genre_name
),
totals AS (
    SELECT c.country, sum(i.total) AS country_total
    FROM fact_invoice i JOIN dim_customer c ON i.customerid = c.customerid GROUP BY c.country
)
SELECT s.country, s.genre_name, CAST(CAST(s.sales AS DECIMAL(38, 2)) AS VARCHAR) || ' $' AS genre_sales,
       CAST(CAST(CASE WHEN t.country_total <> 0 THEN round(s.sales * 100 / t.country_total, 2) END
                 AS DECIMAL(38, 2)) AS VARCHAR) || '%' AS sales_percentage,
       CAST(rank() OVER (PARTITION BY s.country ORDER BY s.sales DESC NULLS FIRST) AS INTEGER) AS country_sales_rank
FROM sales s JOIN totals t ON s.country = t.country
ORDER BY country_sales_rank
