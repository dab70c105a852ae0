monthly AS (
    SELECT t.genre_name, CAST(year(i.invoicedate) AS INTEGER) AS year, CAST(month(i.invoicedate) AS INTEGER) AS month,
           CAST(coalesce(sum(l.unitprice), 0) AS DECIMAL(28, 2)) AS monthly_revenue
    FROM fact_invoiceline l
    JOIN dim_track t ON l.trackid = t.track_id
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_customer c ON i.customerid = c.customerid
    WHERE t.genre_name IS NOT NULL AND i.invoicedate IS NOT NULL
    GROUP BY 1, 2, 3
),
framed AS (
    SELECT *,
           sum(monthly_revenue) OVER (PARTITION BY genre_name ORDER BY year, month
                                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s_sum,
           count(*) OVER (PARTITION BY genre_name ORDER BY year, month
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s_n,
           sum(monthly_revenue) OVER (PARTITION BY genre_name ORDER BY year, month
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_sum,
           count(*) OVER (PARTITION BY genre_name ORDER BY year, month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_n
    FROM monthly
)
SELECT genre_name, year, month, monthly_revenue,
       CAST(s_sum AS DOUBLE) / s_n AS rolling_3m_mean,
       CASE WHEN p_n > 0 THEN CAST(p_sum AS DOUBLE) / p_n END AS expanding_mean,
       coalesce(p_n > 0 AND monthly_revenue * s_n > s_sum, false) AS increase_potential_short,
       coalesce(p_n > 0 AND monthly_revenue * p_n > p_sum, false) AS increase_potential_long
FROM framed
