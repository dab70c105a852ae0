points AS (
    SELECT CAST(t.track_duration_seconds AS DOUBLE) AS x, CAST(l.unitprice * l.quantity AS DOUBLE) AS y
    FROM fact_invoiceline l JOIN dim_track t ON l.trackid = t.track_id
    WHERE t.track_duration_seconds IS NOT NULL AND l.unitprice * l.quantity IS NOT NULL
)
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS correlation FROM points
