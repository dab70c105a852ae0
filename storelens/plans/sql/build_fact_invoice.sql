SELECT * FROM fact_invoice
