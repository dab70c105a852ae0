counts AS (
    SELECT p.playlistid, coalesce(c.n, 0) AS track_count
    FROM playlist p
    LEFT JOIN (SELECT playlistid, count(DISTINCT trackid) AS n FROM dim_playlist GROUP BY playlistid) c
      ON p.playlistid = c.playlistid
    WHERE p.playlistid IS NOT NULL
)
SELECT 'max' AS category, playlistid, track_count, (SELECT avg(track_count) FROM counts) AS avg_track_count
FROM counts WHERE track_count = (SELECT max(track_count) FROM counts)
UNION ALL
SELECT 'min', playlistid, track_count, (SELECT avg(track_count) FROM counts)
FROM counts WHERE track_count = (SELECT min(track_count) FROM counts)
