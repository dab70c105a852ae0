SELECT t.trackid,
       CASE WHEN t.albumid IS NULL THEN 'null albumid'
            WHEN al.albumid IS NULL THEN 'unknown albumid'
            WHEN al.artistid IS NULL THEN 'null artistid'
            WHEN NOT EXISTS (SELECT 1 FROM artist a WHERE a.artistid = al.artistid) THEN 'unknown artistid'
            WHEN t.genreid IS NULL THEN 'null genreid'
            WHEN NOT EXISTS (SELECT 1 FROM genre g WHERE g.genreid = t.genreid) THEN 'unknown genreid'
            WHEN t.mediatypeid IS NULL THEN 'null mediatypeid'
            WHEN NOT EXISTS (SELECT 1 FROM mediatype m WHERE m.mediatypeid = t.mediatypeid) THEN 'unknown mediatypeid'
       END AS reason
FROM track t LEFT JOIN album al ON t.albumid = al.albumid
WHERE t.trackid NOT IN (SELECT track_id FROM dim_track)
