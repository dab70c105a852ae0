SELECT * FROM fact_invoiceline
