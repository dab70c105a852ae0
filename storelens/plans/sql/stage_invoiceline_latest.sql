SELECT invoicelineid, invoiceid, trackid, unitprice, quantity, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY invoicelineid
        ORDER BY last_update DESC, invoiceid DESC, trackid DESC, unitprice DESC, quantity DESC) AS rn
    FROM invoiceline
) WHERE rn = 1
