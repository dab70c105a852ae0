SELECT * FROM dim_playlist
