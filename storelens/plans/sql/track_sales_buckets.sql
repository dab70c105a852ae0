SELECT trackid, total_sales,
       CASE WHEN total_sales = 0 THEN '0' WHEN total_sales BETWEEN 1 AND 5 THEN '1-5'
            WHEN total_sales BETWEEN 6 AND 10 THEN '5-10' ELSE '10<' END AS sales_group
FROM track_sales ORDER BY total_sales DESC
