-- Each track's five most frequent partners on the same invoice.
bought AS (
    SELECT DISTINCT l.invoiceid, l.trackid
    FROM fact_invoiceline l
    JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    JOIN dim_track t ON l.trackid = t.track_id
),
sold AS (SELECT trackid, count(*) AS n FROM bought GROUP BY trackid),
pairs AS (
    SELECT a.trackid AS track_id, b.trackid AS partner_id, count(*) AS invoices_together
    FROM bought a JOIN bought b ON a.invoiceid = b.invoiceid AND a.trackid <> b.trackid
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY invoices_together DESC, partner_id) AS partner_rank
    FROM pairs
)
SELECT r.track_id, CAST(r.partner_rank AS INTEGER) AS partner_rank, r.partner_id, r.invoices_together,
       r.invoices_together / s.n AS confidence,
       (r.invoices_together / s.n) / (p.n / (SELECT count(DISTINCT invoiceid) FROM bought)) AS lift
FROM ranked r JOIN sold s ON r.track_id = s.trackid JOIN sold p ON r.partner_id = p.trackid
WHERE r.partner_rank <= 5
