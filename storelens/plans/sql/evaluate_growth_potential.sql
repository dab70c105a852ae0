-- The picks of each cutoff are found anew from the lines before it.
sales AS (
    SELECT t.artist_name, CAST(date_trunc('month', i.invoicedate) AS DATE) AS month, coalesce(l.unitprice, 0) AS rev
    FROM fact_invoiceline l
    JOIN dim_track t ON l.trackid = t.track_id
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_customer c ON i.customerid = c.customerid
    WHERE t.artist_name IS NOT NULL AND i.invoicedate IS NOT NULL
),
quarters AS (SELECT DISTINCT CAST(date_trunc('quarter', month) AS DATE) AS cutoff FROM sales),
cutoffs AS (SELECT cutoff FROM quarters WHERE cutoff > (SELECT min(cutoff) FROM quarters)),
known AS (
    SELECT cutoff, artist_name, month, sum(rev) AS revenue
    FROM cutoffs JOIN sales ON month < cutoff GROUP BY ALL
),
means AS (
    SELECT *, avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY cutoff, artist_name ORDER BY month ROWS 2 PRECEDING) AS short_mean,
           avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY cutoff, artist_name ORDER BY month
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS long_mean
    FROM known
),
scores AS (
    SELECT cutoff, artist_name,
           sum(CASE WHEN long_mean IS NOT NULL AND revenue > short_mean + 1e-9 THEN 7 * revenue ELSE 0 END)
           + sum(CASE WHEN revenue > long_mean + 1e-9 THEN 3 * revenue ELSE 0 END) AS score
    FROM means GROUP BY ALL
),
picks AS (
    SELECT cutoff, artist_name FROM scores
    QUALIFY row_number() OVER (PARTITION BY cutoff ORDER BY score DESC, artist_name) <= 10
),
around AS (
    SELECT c.cutoff, s.artist_name, p.artist_name IS NOT NULL AS picked,
           sum(CASE WHEN s.month < c.cutoff AND s.month >= c.cutoff - INTERVAL 3 MONTH THEN rev ELSE 0 END) AS before,
           sum(CASE WHEN s.month >= c.cutoff AND s.month < c.cutoff + INTERVAL 3 MONTH THEN rev ELSE 0 END) AS after
    FROM cutoffs c CROSS JOIN sales s LEFT JOIN picks p ON p.cutoff = c.cutoff AND p.artist_name = s.artist_name
    GROUP BY ALL
),
sums AS (
    SELECT cutoff, count(*) FILTER (picked) AS picks, count(*) FILTER (picked AND after > before) AS grown_picks,
           sum(before) FILTER (picked) AS picks_before, sum(after) FILTER (picked) AS picks_after,
           sum(before) AS all_before, sum(after) AS all_after
    FROM around GROUP BY cutoff
)
SELECT cutoff, picks, grown_picks, CAST(picks_before AS DECIMAL(28, 2)) AS picks_before,
       CAST(picks_after AS DECIMAL(28, 2)) AS picks_after, CAST(all_before AS DECIMAL(28, 2)) AS all_before,
       CAST(all_after AS DECIMAL(28, 2)) AS all_after,
       CAST(picks_after - picks_before AS DOUBLE) * 100 / nullif(CAST(picks_before AS DOUBLE), 0) AS picks_growth_percent,
       CAST(all_after - all_before AS DOUBLE) * 100 / nullif(CAST(all_before AS DOUBLE), 0) AS all_growth_percent
FROM sums
