yearly AS (
    SELECT t.genre_name, CAST(year(i.invoicedate) AS INTEGER) AS year,
           CAST(coalesce(sum(coalesce(l.unitprice * l.quantity, 0)), 0) AS DECIMAL(38, 2)) AS revenue
    FROM fact_invoiceline l
    JOIN dim_track t ON l.trackid = t.track_id
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    WHERE t.genre_name IS NOT NULL AND i.invoicedate IS NOT NULL
    GROUP BY 1, 2
)
SELECT genre_name, year, revenue, previous_revenue,
       CASE WHEN previous_revenue <> 0
            THEN CAST((revenue - previous_revenue) * 100 AS DOUBLE) / CAST(previous_revenue AS DOUBLE) END
           AS growth_percentage
FROM (SELECT *, lag(revenue) OVER (PARTITION BY genre_name ORDER BY year) AS previous_revenue FROM yearly)
