-- Every stored spelling of a country beside the spelling most rows use.
stored AS (
    SELECT country AS spelling, 1 AS customers, 0 AS invoices FROM store_customer WHERE country IS NOT NULL
    UNION ALL
    SELECT billingcountry, 0, 1 FROM invoice WHERE billingcountry IS NOT NULL
),
ranked AS (
    SELECT trim(spelling) AS name,
           row_number() OVER (PARTITION BY lower(trim(spelling)) ORDER BY count(*) DESC, trim(spelling)) AS place
    FROM stored GROUP BY trim(spelling)
)
SELECT s.spelling, r.name AS standard_name, CAST(sum(s.customers) AS BIGINT) AS customer_count,
       CAST(sum(s.invoices) AS BIGINT) AS invoice_count
FROM stored s JOIN ranked r ON lower(trim(s.spelling)) = lower(r.name) AND r.place = 1
GROUP BY s.spelling, r.name
