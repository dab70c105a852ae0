SELECT date, status_code, rate, issue FROM (
    SELECT date, status_code, rate,
           CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'http_error'
                WHEN rate IS NULL THEN 'missing_rate'
                WHEN rate <= 0 THEN 'non_positive' END AS issue
    FROM chosen
) WHERE issue IS NOT NULL
