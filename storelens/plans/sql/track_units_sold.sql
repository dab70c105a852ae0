SELECT trackid, count(*) AS line_count, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units,
       CAST(sum(coalesce(unitprice * quantity, 0)) AS DECIMAL(38, 2)) AS revenue
FROM sold_lines GROUP BY trackid
