-- Lines per artist name and the exact number of distinct buyers.
SELECT t.artist_name, count(*) AS line_count, CAST(count(DISTINCT i.customerid) AS DOUBLE) AS approx_customers
FROM fact_invoiceline l
JOIN dim_track t ON l.trackid = t.track_id
JOIN fact_invoice i ON l.invoiceid = i.invoiceid
JOIN dim_customer c ON i.customerid = c.customerid
WHERE t.artist_name IS NOT NULL
GROUP BY t.artist_name
