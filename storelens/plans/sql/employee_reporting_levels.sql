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
),
ends AS (SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY start)
SELECT e.start AS employeeid,
       CAST(CASE WHEN l.parent IS NULL THEN e.steps END AS INTEGER) AS levels,
       CASE WHEN l.parent IS NULL THEN e.cur END AS top_id
FROM ends e JOIN links l ON l.id = e.cur
