sales AS (
    SELECT l.trackid, CAST(i.invoicedate AS DATE) AS day
    FROM fact_invoiceline l JOIN fact_invoice i ON l.invoiceid = i.invoiceid
    WHERE i.invoicedate IS NOT NULL
),
added AS (
    SELECT playlistid, trackid, max(name) AS name, CAST(min(added_at) AS DATE) AS day FROM dim_playlist GROUP BY ALL
),
counted AS (
    SELECT * FROM added
    WHERE day - 30 >= (SELECT min(day) FROM sales) AND day + 29 <= (SELECT max(day) FROM sales)
),
sold AS (
    SELECT c.playlistid, c.trackid, count(*) FILTER (s.day < c.day) AS before, count(*) FILTER (s.day >= c.day) AS after
    FROM counted c JOIN sales s ON s.trackid = c.trackid AND s.day BETWEEN c.day - 30 AND c.day + 29
    GROUP BY ALL
)
SELECT c.playlistid, max(c.name) AS playlist_name, count(*) AS tracks_added, coalesce(sum(before), 0) AS lines_before,
       coalesce(sum(after), 0) AS lines_after,
       CASE WHEN sum(before) > 0 THEN (coalesce(sum(after), 0) - sum(before)) * 100.0 / sum(before) END AS change_percent
FROM counted c LEFT JOIN sold s ON s.playlistid = c.playlistid AND s.trackid = c.trackid
GROUP BY c.playlistid
