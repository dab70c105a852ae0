SELECT * FROM dim_track
