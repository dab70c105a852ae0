monthly AS (
    SELECT t.artist_name, CAST(year(i.invoicedate) AS INTEGER) AS year, CAST(month(i.invoicedate) AS INTEGER) AS month,
           CAST(coalesce(sum(l.unitprice), 0) AS DECIMAL(28, 2)) AS monthly_revenue
    FROM fact_invoiceline l
    JOIN dim_track t ON l.trackid = t.track_id
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_customer c ON i.customerid = c.customerid
    WHERE t.artist_name IS NOT NULL AND i.invoicedate IS NOT NULL
    GROUP BY 1, 2, 3
),
framed AS (
    SELECT *,
           sum(monthly_revenue) OVER (PARTITION BY artist_name ORDER BY year, month
                                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s_sum,
           count(*) OVER (PARTITION BY artist_name ORDER BY year, month
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s_n,
           sum(monthly_revenue) OVER (PARTITION BY artist_name ORDER BY year, month
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_sum,
           count(*) OVER (PARTITION BY artist_name ORDER BY year, month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_n
    FROM monthly
)
, trend AS (SELECT artist_name, year, month, monthly_revenue,
       CAST(s_sum AS DOUBLE) / s_n AS rolling_3m_mean,
       CASE WHEN p_n > 0 THEN CAST(p_sum AS DOUBLE) / p_n END AS expanding_mean,
       coalesce(p_n > 0 AND monthly_revenue * s_n > s_sum, false) AS increase_potential_short,
       coalesce(p_n > 0 AND monthly_revenue * p_n > p_sum, false) AS increase_potential_long
FROM framed
),
lines AS (
    SELECT t.artist_name, l.unitprice AS rev, i.customerid
    FROM fact_invoiceline l
    JOIN dim_track t ON l.trackid = t.track_id
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_customer c ON i.customerid = c.customerid
    WHERE t.artist_name IS NOT NULL
),
totals AS (
    SELECT artist_name, CAST(coalesce(sum(rev), 0) AS DECIMAL(28, 2)) AS total_revenue,
           count(DISTINCT customerid) AS unique_customers
    FROM lines GROUP BY artist_name
),
flags AS (
    SELECT artist_name,
           sum(CASE WHEN increase_potential_short THEN monthly_revenue ELSE 0 END) AS short,
           sum(CASE WHEN increase_potential_long THEN monthly_revenue ELSE 0 END) AS long
    FROM trend GROUP BY artist_name
)
SELECT t.artist_name, t.total_revenue, t.unique_customers,
       CAST(coalesce(f.short, 0) AS DECIMAL(28, 2)) AS short_term_growth_revenue,
       CAST(coalesce(f.long, 0) AS DECIMAL(28, 2)) AS long_term_growth_revenue,
       CAST(0.7 * coalesce(f.short, 0) + 0.3 * coalesce(f.long, 0) AS DECIMAL(38, 3)) AS blow_up_potential
FROM totals t LEFT JOIN flags f ON t.artist_name = f.artist_name
ORDER BY blow_up_potential DESC, t.artist_name LIMIT 10
