counts AS (
    SELECT c.customerid, t.genre_name, count(*) AS purchase_count
    FROM dim_customer c
    JOIN fact_invoice i ON i.customerid = c.customerid
    JOIN fact_invoiceline l ON l.invoiceid = i.invoiceid
    JOIN dim_track t ON l.trackid = t.track_id
    WHERE t.genre_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT customerid AS customer_id, genre_name AS genre, purchase_count, CAST(r AS INTEGER) AS genre_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY purchase_count DESC, genre_name) AS r FROM counts
) WHERE r <= 2
