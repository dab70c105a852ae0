sales AS (
    SELECT t.genre_name, CASE WHEN month(i.invoicedate) IN (12, 1, 2) THEN 'winter' WHEN month(i.invoicedate) IN (3, 4, 5) THEN 'spring' WHEN month(i.invoicedate) IN (6, 7, 8) THEN 'summer' WHEN month(i.invoicedate) IN (9, 10, 11) THEN 'fall' END AS season,
           CAST(sum(l.unitprice * l.quantity) AS DECIMAL(28, 2)) AS total_revenue,
           count(DISTINCT i.customerid) AS unique_customers
    FROM fact_invoiceline l
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_track t ON l.trackid = t.track_id
    GROUP BY 1, 2
)
SELECT genre_name, season, total_revenue, unique_customers FROM (
    SELECT *, rank() OVER (PARTITION BY season ORDER BY total_revenue DESC NULLS FIRST) AS r FROM sales
) WHERE r <= 3
ORDER BY season ASC NULLS LAST, total_revenue DESC NULLS FIRST
