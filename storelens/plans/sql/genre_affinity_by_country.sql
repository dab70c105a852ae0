-- Genre share of each country's line revenue against the genre's store-wide share.
sales AS (
    SELECT c.country, t.genre_name, sum(l.quantity * l.unitprice) AS genre_sales
    FROM fact_invoiceline l
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_customer c ON i.customerid = c.customerid
    JOIN dim_track t ON l.trackid = t.track_id
    GROUP BY c.country, t.genre_name
),
country_totals AS (
    SELECT country, sum(genre_sales) AS country_sales FROM sales GROUP BY country
),
genre_totals AS (
    SELECT genre_name, sum(genre_sales) AS store_genre_sales FROM sales GROUP BY genre_name
),
shares AS (
    SELECT s.country, s.genre_name, s.genre_sales,
           CAST(s.genre_sales AS DOUBLE) / nullif(CAST(ct.country_sales AS DOUBLE), 0) AS country_share,
           CAST(gt.store_genre_sales AS DOUBLE) / nullif(CAST((SELECT sum(genre_sales) FROM sales) AS DOUBLE), 0) AS store_share
    FROM sales s
    JOIN country_totals ct ON s.country IS NOT DISTINCT FROM ct.country
    JOIN genre_totals gt ON s.genre_name IS NOT DISTINCT FROM gt.genre_name
),
scored AS (SELECT *, country_share / nullif(store_share, 0) AS affinity FROM shares)
SELECT country, genre_name, CAST(genre_sales AS DECIMAL(28, 2)) AS genre_sales, country_share, store_share, affinity,
       CAST(rank() OVER (PARTITION BY country ORDER BY affinity DESC NULLS LAST) AS INTEGER) AS affinity_rank
FROM scored
