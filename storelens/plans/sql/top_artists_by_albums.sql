SELECT artist_id, artist_name, count(DISTINCT album_id) AS album_count
FROM dim_track WHERE artist_name IS NOT NULL GROUP BY artist_id, artist_name
ORDER BY album_count DESC, artist_id LIMIT 5
