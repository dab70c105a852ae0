SELECT c.customerid, s.first_invoice, s.last_invoice,
       CAST(date_diff('day', CAST(s.last_invoice AS DATE), DATE '2025-01-01') AS INTEGER) AS days_since_last,
       coalesce(s.invoice_count, 0) AS invoice_count,
       CAST(coalesce(s.total_spent, 0) AS DECIMAL(28, 2)) AS total_spent, s.avg_invoice
FROM dim_customer c
LEFT JOIN (SELECT customerid, min(invoicedate) AS first_invoice, max(invoicedate) AS last_invoice,
                  count(*) AS invoice_count, sum(total) AS total_spent,
                  CAST(sum(total) AS DOUBLE) / count(total) AS avg_invoice
           FROM fact_invoice GROUP BY customerid) s ON c.customerid = s.customerid
