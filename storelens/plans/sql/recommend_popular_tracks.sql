counts AS (
    SELECT c.customerid, t.genre_name, count(*) AS purchase_count
    FROM dim_customer c
    JOIN fact_invoice i ON i.customerid = c.customerid
    JOIN fact_invoiceline l ON l.invoiceid = i.invoiceid
    JOIN dim_track t ON l.trackid = t.track_id
    WHERE t.genre_name IS NOT NULL
    GROUP BY 1, 2
),
fav AS (
    SELECT customerid, genre_name FROM (
        SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY purchase_count DESC, genre_name) AS r
        FROM counts) WHERE r <= 2
),
owned AS (
    SELECT DISTINCT c.customerid, l.trackid
    FROM dim_customer c JOIN fact_invoice i ON i.customerid = c.customerid
    JOIN fact_invoiceline l ON l.invoiceid = i.invoiceid
),
candidates AS (
    SELECT f.customerid, f.genre_name, d.track_id, d.track_name,
           row_number() OVER (PARTITION BY f.customerid, f.genre_name ORDER BY coalesce(s.total_sales, 0) DESC, d.track_id) AS r
    FROM fav f JOIN dim_track d ON d.genre_name = f.genre_name
    LEFT JOIN track_sales s ON s.trackid = d.track_id
    WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customerid = f.customerid AND o.trackid = d.track_id)
)
SELECT customerid AS customer_id, genre_name AS genre, track_id, track_name FROM candidates WHERE r <= 3
