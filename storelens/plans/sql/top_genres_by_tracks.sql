SELECT genre_id, genre_name, count(*) AS track_count
FROM dim_track WHERE genre_name IS NOT NULL GROUP BY genre_id, genre_name
ORDER BY track_count DESC, genre_id LIMIT 5
