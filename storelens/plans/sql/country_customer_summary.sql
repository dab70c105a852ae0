stats AS (
    SELECT c.customerid, c.country, s.orders, s.mean_total
    FROM dim_customer c
    LEFT JOIN (SELECT customerid, count(*) AS orders, sum(total) / count(total) AS mean_total
               FROM fact_invoice GROUP BY customerid) s ON c.customerid = s.customerid
),
labels AS (
    SELECT DISTINCT CASE WHEN count(*) = 1 THEN 'other' ELSE country END AS label
    FROM dim_customer GROUP BY country
),
per_country AS (
    SELECT country, count(*) AS customer_count, avg(orders) AS avg_orders, avg(mean_total) AS avg_total
    FROM stats GROUP BY country
)
SELECT l.label AS country, coalesce(p.customer_count, 0) AS customer_count,
       coalesce(CAST(p.avg_orders AS DOUBLE), 0.0) AS avg_orders_per_customer,
       coalesce(CAST(p.avg_total AS DOUBLE), 0.0) AS avg_total_per_customer
FROM labels l LEFT JOIN per_country p ON l.label = p.country
ORDER BY country ASC NULLS LAST
