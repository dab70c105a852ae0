cells AS (
    SELECT CAST(month(invoicedate) AS INTEGER) AS month, year(invoicedate) AS year,
           CAST(coalesce(sum(total), 0) AS DECIMAL(28, 2)) AS v
    FROM fact_invoice WHERE invoicedate IS NOT NULL AND year(invoicedate) BETWEEN 2021 AND 2024 GROUP BY 1, 2
)
SELECT month, max(CASE WHEN year = 2021 THEN v END) AS y2021, max(CASE WHEN year = 2022 THEN v END) AS y2022,
       max(CASE WHEN year = 2023 THEN v END) AS y2023, max(CASE WHEN year = 2024 THEN v END) AS y2024
FROM cells GROUP BY month ORDER BY month
