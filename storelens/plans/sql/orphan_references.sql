SELECT refs.table_name, refs.column_name, refs.target_table, c.checked_rows, c.orphan_rows, c.orphan_values FROM (
  VALUES ('album', 'artistid', 'artist'), ('track', 'albumid', 'album'), ('track', 'genreid', 'genre'),
         ('track', 'mediatypeid', 'mediatype'), ('playlisttrack', 'playlistid', 'playlist'),
         ('playlisttrack', 'trackid', 'track'), ('store_customer', 'supportrepid', 'employee'),
         ('employee', 'reportsto', 'employee'), ('invoice', 'customerid', 'store_customer'),
         ('invoiceline', 'invoiceid', 'invoice'), ('invoiceline', 'trackid', 'track')
) AS refs(table_name, column_name, target_table)
JOIN (
  SELECT 'album' AS t, 'artistid' AS c, count(*) AS checked_rows,
         count(*) FILTER (WHERE artistid NOT IN (SELECT artistid FROM artist WHERE artistid IS NOT NULL)) AS orphan_rows,
         count(DISTINCT artistid) FILTER (WHERE artistid NOT IN (SELECT artistid FROM artist WHERE artistid IS NOT NULL)) AS orphan_values
  FROM album WHERE artistid IS NOT NULL
  UNION ALL
  SELECT 'track', 'albumid', count(*),
         count(*) FILTER (WHERE albumid NOT IN (SELECT albumid FROM album WHERE albumid IS NOT NULL)),
         count(DISTINCT albumid) FILTER (WHERE albumid NOT IN (SELECT albumid FROM album WHERE albumid IS NOT NULL))
  FROM track WHERE albumid IS NOT NULL
  UNION ALL
  SELECT 'track', 'genreid', count(*),
         count(*) FILTER (WHERE genreid NOT IN (SELECT genreid FROM genre WHERE genreid IS NOT NULL)),
         count(DISTINCT genreid) FILTER (WHERE genreid NOT IN (SELECT genreid FROM genre WHERE genreid IS NOT NULL))
  FROM track WHERE genreid IS NOT NULL
  UNION ALL
  SELECT 'track', 'mediatypeid', count(*),
         count(*) FILTER (WHERE mediatypeid NOT IN (SELECT mediatypeid FROM mediatype WHERE mediatypeid IS NOT NULL)),
         count(DISTINCT mediatypeid) FILTER (WHERE mediatypeid NOT IN (SELECT mediatypeid FROM mediatype WHERE mediatypeid IS NOT NULL))
  FROM track WHERE mediatypeid IS NOT NULL
  UNION ALL
  SELECT 'playlisttrack', 'playlistid', count(*),
         count(*) FILTER (WHERE playlistid NOT IN (SELECT playlistid FROM playlist WHERE playlistid IS NOT NULL)),
         count(DISTINCT playlistid) FILTER (WHERE playlistid NOT IN (SELECT playlistid FROM playlist WHERE playlistid IS NOT NULL))
  FROM playlisttrack WHERE playlistid IS NOT NULL
  UNION ALL
  SELECT 'playlisttrack', 'trackid', count(*),
         count(*) FILTER (WHERE trackid NOT IN (SELECT trackid FROM track WHERE trackid IS NOT NULL)),
         count(DISTINCT trackid) FILTER (WHERE trackid NOT IN (SELECT trackid FROM track WHERE trackid IS NOT NULL))
  FROM playlisttrack WHERE trackid IS NOT NULL
  UNION ALL
  SELECT 'store_customer', 'supportrepid', count(*),
         count(*) FILTER (WHERE supportrepid NOT IN (SELECT employeeid FROM employee WHERE employeeid IS NOT NULL)),
         count(DISTINCT supportrepid) FILTER (WHERE supportrepid NOT IN (SELECT employeeid FROM employee WHERE employeeid IS NOT NULL))
  FROM store_customer WHERE supportrepid IS NOT NULL
  UNION ALL
  SELECT 'employee', 'reportsto', count(*),
         count(*) FILTER (WHERE reportsto NOT IN (SELECT employeeid FROM employee WHERE employeeid IS NOT NULL)),
         count(DISTINCT reportsto) FILTER (WHERE reportsto NOT IN (SELECT employeeid FROM employee WHERE employeeid IS NOT NULL))
  FROM employee WHERE reportsto IS NOT NULL
  UNION ALL
  SELECT 'invoice', 'customerid', count(*),
         count(*) FILTER (WHERE customerid NOT IN (SELECT customerid FROM store_customer WHERE customerid IS NOT NULL)),
         count(DISTINCT customerid) FILTER (WHERE customerid NOT IN (SELECT customerid FROM store_customer WHERE customerid IS NOT NULL))
  FROM invoice WHERE customerid IS NOT NULL
  UNION ALL
  SELECT 'invoiceline', 'invoiceid', count(*),
         count(*) FILTER (WHERE invoiceid NOT IN (SELECT invoiceid FROM invoice WHERE invoiceid IS NOT NULL)),
         count(DISTINCT invoiceid) FILTER (WHERE invoiceid NOT IN (SELECT invoiceid FROM invoice WHERE invoiceid IS NOT NULL))
  FROM invoiceline WHERE invoiceid IS NOT NULL
  UNION ALL
  SELECT 'invoiceline', 'trackid', count(*),
         count(*) FILTER (WHERE trackid NOT IN (SELECT trackid FROM track WHERE trackid IS NOT NULL)),
         count(DISTINCT trackid) FILTER (WHERE trackid NOT IN (SELECT trackid FROM track WHERE trackid IS NOT NULL))
  FROM invoiceline WHERE trackid IS NOT NULL
) AS c ON refs.table_name = c.t AND refs.column_name = c.c
