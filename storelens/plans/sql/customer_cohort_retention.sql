-- Customers by month of first purchase, followed through their later months.
dated AS (
    SELECT customerid, CAST(date_trunc('month', invoicedate) AS DATE) AS month, total,
           CAST(date_trunc('month', min(invoicedate) OVER (PARTITION BY customerid)) AS DATE) AS cohort_month
    FROM fact_invoice WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM dated GROUP BY cohort_month)
SELECT d.cohort_month, CAST(date_diff('month', d.cohort_month, d.month) AS INTEGER) AS months_since, s.cohort_size,
       count(DISTINCT d.customerid) AS active_customers, count(DISTINCT d.customerid) / s.cohort_size AS retention,
       CAST(coalesce(sum(d.total), 0) AS DECIMAL(28, 2)) AS revenue
FROM dated d JOIN sizes s ON d.cohort_month = s.cohort_month
GROUP BY d.cohort_month, d.month, s.cohort_size
