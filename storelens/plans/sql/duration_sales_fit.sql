points AS (
    SELECT CAST(t.track_duration_seconds AS DOUBLE) AS x, CAST(l.unitprice * l.quantity AS DOUBLE) AS y
    FROM fact_invoiceline l JOIN dim_track t ON l.trackid = t.track_id
    WHERE t.track_duration_seconds IS NOT NULL AND l.unitprice * l.quantity IS NOT NULL
)
SELECT CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept, count(*) AS point_count
FROM points
