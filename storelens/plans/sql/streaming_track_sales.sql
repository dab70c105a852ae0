SELECT trackid, total_sales FROM track_sales
