-- Shared relations of the warehouse, over the staging tables as views.
dept_lines AS (
    SELECT seq, payload, strpos(payload, '-') AS cut
    FROM raw_landing
    WHERE source = 'departments.txt' AND payload IS NOT NULL AND trim(payload) <> ''
      AND lower(trim(payload)) <> 'department_id-department_name'
),
departments AS (
    SELECT TRY_CAST(trim(substr(payload, 1, cut - 1)) AS BIGINT) AS department_id,
           trim(substr(payload, cut + 1)) AS department_name, seq
    FROM dept_lines WHERE cut > 0
),
budget_records AS (
    SELECT payload AS rec FROM raw_landing
    WHERE source = 'budget_part1.jsonl' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    UNION ALL
    SELECT rec FROM (
        SELECT unnest(json_extract(payload, '$[*]')) AS rec FROM raw_landing
        WHERE source = 'budget_part2.json' AND json_valid(payload) AND json_type(payload) = 'ARRAY'
    ) WHERE json_type(rec) = 'OBJECT'
),
budgets AS (
    SELECT TRY_CAST(json_extract_string(rec, '$.department_id') AS BIGINT) AS department_id,
           TRY_CAST(json_extract_string(rec, '$.budget') AS DECIMAL(18, 2)) AS budget
    FROM budget_records
),
department_budget AS (
    SELECT d.department_id, d.department_name, b.total_budget
    FROM (SELECT department_id, arg_min(department_name, seq) AS department_name
          FROM departments WHERE department_id IS NOT NULL GROUP BY department_id) d
    JOIN (SELECT department_id, CAST(coalesce(sum(budget), 0) AS DECIMAL(18, 2)) AS total_budget
          FROM budgets WHERE department_id IS NOT NULL GROUP BY department_id) b
      ON d.department_id = b.department_id
),
rate_dates AS (
    SELECT DISTINCT CAST(invoicedate AS DATE) AS date FROM invoice WHERE invoicedate IS NOT NULL
),
rate_responses AS (
    SELECT DISTINCT request_date, seq, status_code, payload, received_at
    FROM raw_landing WHERE source = 'rates_api'
),
chosen AS (
    SELECT request_date AS date, status_code, payload,
           CASE WHEN json_valid(payload)
                     AND json_type(json_extract(payload, '$.data.ILS')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(payload, '$.data.ILS') AS DECIMAL(18, 10)) END AS rate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY request_date
                                     ORDER BY received_at DESC, seq DESC, status_code DESC, payload DESC) AS rn
        FROM rate_responses WHERE request_date IN (SELECT date FROM rate_dates)
    ) WHERE rn = 1
),
exchange_rates AS (
    SELECT CAST(date AS TIMESTAMP) AS date, 'ILS' AS currency, rate
    FROM chosen WHERE status_code = 200 AND rate IS NOT NULL
),
dim_currency AS (SELECT date, currency, rate FROM exchange_rates),
dim_playlist AS (
    SELECT DISTINCT pt.playlistid, pt.trackid, pt.added_at, p.name
    FROM playlisttrack pt JOIN playlist p ON pt.playlistid = p.playlistid
),
dim_customer AS (
    SELECT customerid,
           upper(substr(coalesce(firstname, ''), 1, 1)) || lower(substr(coalesce(firstname, ''), 2)) AS firstname,
           upper(substr(coalesce(lastname, ''), 1, 1)) || lower(substr(coalesce(lastname, ''), 2)) AS lastname,
           email, substr(email, instr(email, '@') + 1) AS domain, company, address, city, state, country,
           postalcode, phone, fax, supportrepid, last_update
    FROM store_customer
),
dim_employee AS (
    SELECT DISTINCT e.employeeid, e.lastname, e.firstname, e.title, e.reportsto, e.departmentid, e.hiredate,
           e.email, e.last_update, b.department_name, b.total_budget,
           CAST(date_part('year', age(TIMESTAMP '2025-01-01', e.hiredate)) AS VARCHAR) || ' Years' AS hire_length,
           substr(e.email, instr(e.email, '@') + 1) AS domain,
           CASE WHEN e.employeeid IN (SELECT reportsto FROM employee WHERE reportsto IS NOT NULL)
                THEN '1' ELSE '0' END AS is_manager
    FROM employee e JOIN department_budget b ON e.departmentid = b.department_id
),
dim_track AS (
    SELECT t.trackid AS track_id, t.name AS track_name, al.albumid AS album_id, al.title AS album_title,
           al.last_update AS album_last_update, ar.artistid AS artist_id, ar.name AS artist_name,
           ar.last_update AS artist_last_update, g.genreid AS genre_id, g.name AS genre_name,
           g.last_update AS genre_last_update, m.mediatypeid AS mediatype_id, m.name AS mediatype_name,
           m.last_update AS mediatype_last_update, t.milliseconds AS track_duration_milliseconds,
           CAST(round(t.milliseconds * 0.001, 2) AS DECIMAL(18, 2)) AS track_duration_seconds,
           coalesce(CAST(t.milliseconds // 60000 AS VARCHAR), '') || ':'
               || coalesce(lpad(CAST((t.milliseconds % 60000) // 1000 AS VARCHAR), 2, '0'), '')
               AS track_duration_formatted,
           t.unitprice AS track_unit_price, t.composer AS track_composer, t.bytes AS track_size_bytes,
           t.last_update AS track_last_update
    FROM track t
    JOIN album al ON t.albumid = al.albumid
    JOIN artist ar ON al.artistid = ar.artistid
    JOIN genre g ON t.genreid = g.genreid
    JOIN mediatype m ON t.mediatypeid = m.mediatypeid
),
fact_invoice AS (SELECT invoiceid, customerid, invoicedate, total FROM invoice),
fact_invoiceline AS (
    SELECT invoicelineid, invoiceid, trackid, unitprice, quantity, last_update FROM invoiceline
),
sold_lines AS (
    SELECT l.* FROM fact_invoiceline l WHERE l.invoiceid IN (SELECT invoiceid FROM fact_invoice)
),
track_sales AS (
    SELECT trackid, count(*) AS total_sales FROM sold_lines GROUP BY trackid
)
