SELECT case_year, id, case_code, date, title, result,
    CASE WHEN case_code IS NULL THEN 1 ELSE count(*) OVER copies END AS n_copies
FROM case_events
WINDOW copies AS (
    PARTITION BY case_code, date, title, issued_date, signed_date, creation_date, status_date,
        status, officer, time, result, link, canceled)
QUALIFY case_code IS NULL OR row_number() OVER (copies ORDER BY case_year, id) = 1
