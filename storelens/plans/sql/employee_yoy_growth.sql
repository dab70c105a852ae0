emp AS (SELECT DISTINCT employeeid AS employee_id, hire_length FROM dim_employee),
yearly AS (
    SELECT e.employee_id, e.hire_length, CAST(year(i.invoicedate) AS INTEGER) AS year,
           count(*) AS customer_count, CAST(sum(i.total) AS DECIMAL(28, 2)) AS year_total
    FROM fact_invoice i
    JOIN dim_customer c ON i.customerid = c.customerid
    JOIN emp e ON c.supportrepid = e.employee_id
    GROUP BY e.employee_id, e.hire_length, year(i.invoicedate)
)
SELECT employee_id, hire_length, year, customer_count, year_total, previous_year_total,
       CASE WHEN previous_year_total <> 0
            THEN CAST((year_total - previous_year_total) * 100 AS DOUBLE) / CAST(previous_year_total AS DOUBLE)
       END AS yoy_growth_percentage
FROM (SELECT *, lag(year_total) OVER (PARTITION BY employee_id ORDER BY year ASC NULLS LAST)
                AS previous_year_total FROM yearly)
ORDER BY employee_id, year ASC NULLS LAST
