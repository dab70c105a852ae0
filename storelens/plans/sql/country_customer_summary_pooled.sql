sizes AS (SELECT country, count(*) AS n FROM dim_customer GROUP BY country),
stats AS (
    SELECT CASE WHEN c.country IS NOT NULL AND z.n = 1 THEN 'other' ELSE c.country END AS country,
           s.orders, s.mean_total
    FROM dim_customer c
    LEFT JOIN sizes z ON c.country IS NOT DISTINCT FROM z.country
    LEFT JOIN (SELECT customerid, count(*) AS orders, sum(total) / count(total) AS mean_total
               FROM fact_invoice GROUP BY customerid) s ON c.customerid = s.customerid
)
SELECT country, count(*) AS customer_count, coalesce(CAST(avg(orders) AS DOUBLE), 0.0) AS avg_orders_per_customer,
       coalesce(CAST(avg(mean_total) AS DOUBLE), 0.0) AS avg_total_per_customer
FROM stats GROUP BY country ORDER BY country ASC NULLS LAST
