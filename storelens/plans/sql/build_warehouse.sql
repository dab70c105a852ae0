SELECT 'dim_currency' AS table_name, count(*) AS row_count FROM dim_currency
UNION ALL SELECT 'dim_playlist', count(*) FROM dim_playlist
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_employee', count(*) FROM dim_employee
UNION ALL SELECT 'dim_track', count(*) FROM dim_track
UNION ALL SELECT 'fact_invoice', count(*) FROM fact_invoice
UNION ALL SELECT 'fact_invoiceline', count(*) FROM fact_invoiceline
