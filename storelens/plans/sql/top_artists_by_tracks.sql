SELECT artist_id, artist_name, count(*) AS track_count
FROM dim_track WHERE artist_name IS NOT NULL GROUP BY artist_id, artist_name
ORDER BY track_count DESC, artist_id LIMIT 5
