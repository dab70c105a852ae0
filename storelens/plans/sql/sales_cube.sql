-- Every subtotal of sales by time, country and genre.
lines AS (
    SELECT CAST(year(i.invoicedate) AS INTEGER) AS year, CAST(month(i.invoicedate) AS INTEGER) AS month, c.country,
           t.genre_name, c.customerid, coalesce(l.unitprice * l.quantity, 0) AS amount
    FROM fact_invoiceline l
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_customer c ON i.customerid = c.customerid
    JOIN dim_track t ON l.trackid = t.track_id
)
SELECT CASE WHEN grouping(year) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'year' ELSE 'month' END AS time_level,
       grouping(country) = 1 AS all_countries, grouping(genre_name) = 1 AS all_genres, year, month, country, genre_name,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue, count(*) AS line_count,
       count(DISTINCT customerid) AS unique_customers
FROM lines
GROUP BY GROUPING SETS (
    (year, month, country, genre_name), (year, month, country), (year, month, genre_name), (year, month),
    (year, country, genre_name), (year, country), (year, genre_name), (year),
    (country, genre_name), (country), (genre_name), ())
HAVING count(*) > 0
