latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoicelineid
            ORDER BY last_update DESC, invoiceid DESC, trackid DESC, unitprice DESC, quantity DESC) AS rn
        FROM invoiceline) WHERE rn = 1
),
per_invoice AS (
    SELECT i.invoiceid, i.total, count(l.invoicelineid) AS line_count,
           CAST(coalesce(sum(coalesce(l.unitprice * l.quantity, 0)), 0) AS DECIMAL(38, 2)) AS line_total
    FROM invoice i LEFT JOIN latest l ON l.invoiceid = i.invoiceid
    GROUP BY i.invoiceid, i.total
)
SELECT invoiceid, total, line_total, line_count, CAST(total - line_total AS DECIMAL(38, 2)) AS difference
FROM per_invoice WHERE total IS NULL OR total <> line_total
