links AS (
    SELECT e.employeeid AS id, p.employeeid AS parent
    FROM employee e LEFT JOIN employee p ON e.reportsto = p.employeeid
),
walk(start, cur, steps, path) AS (
    SELECT id, id, 0, [id] FROM links
    UNION ALL
    SELECT w.start, l.parent, w.steps + 1, list_append(w.path, l.parent)
    FROM walk w JOIN links l ON l.id = w.cur
    WHERE l.parent IS NOT NULL AND NOT list_contains(w.path, l.parent)
)
SELECT e.employeeid,
       (SELECT count(*) FROM employee d WHERE d.reportsto = e.employeeid AND d.employeeid <> e.employeeid)
           AS direct_reports,
       (SELECT count(DISTINCT w.start) FROM walk w WHERE w.cur = e.employeeid AND w.start <> e.employeeid)
           AS total_reports
FROM employee e
