-- Revenue per season and genre with the exact number of distinct buying customers.
lines AS (
    SELECT t.genre_name, i.customerid, l.unitprice * l.quantity AS revenue,
           CASE WHEN month(i.invoicedate) IN (12, 1, 2) THEN 'winter' WHEN month(i.invoicedate) IN (3, 4, 5) THEN 'spring'
                WHEN month(i.invoicedate) IN (6, 7, 8) THEN 'summer' WHEN month(i.invoicedate) IN (9, 10, 11) THEN 'fall' END AS season
    FROM fact_invoiceline l
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_track t ON l.trackid = t.track_id
    WHERE t.genre_name IS NOT NULL
)
SELECT season, genre_name, CAST(coalesce(sum(coalesce(revenue, 0)), 0) AS DECIMAL(38, 2)) AS total_revenue,
       CAST(count(DISTINCT customerid) AS DOUBLE) AS approx_customers
FROM lines GROUP BY season, genre_name
