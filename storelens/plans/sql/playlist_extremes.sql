counts AS (SELECT playlistid, count(DISTINCT trackid) AS track_count FROM dim_playlist GROUP BY playlistid)
SELECT 'max' AS category, playlistid, track_count, (SELECT avg(track_count) FROM counts) AS avg_track_count
FROM counts WHERE track_count = (SELECT max(track_count) FROM counts)
UNION ALL
SELECT 'min', playlistid, track_count, (SELECT avg(track_count) FROM counts)
FROM counts WHERE track_count = (SELECT min(track_count) FROM counts)
