WITH updates AS (
    SELECT DISTINCT ON (case_code) case_code, overview.*, snapshot_date
    FROM scraped_records
    WHERE kind = 'overview' AND case_code IS NOT NULL AND overview IS NOT NULL
    ORDER BY snapshot_date DESC, record_id
)
SELECT u.* EXCLUDE (snapshot_date),
    CASE WHEN t.case_code IS NULL THEN 'inserted'
        WHEN [u.style, u.case_type, u.date, u.url, u.status, u.location]
            IS NOT DISTINCT FROM [t.style, t.case_type, t.date, t.url, t.status, t.location]
            THEN 'unchanged'
        ELSE 'updated' END AS action,
    u.snapshot_date
FROM updates u
LEFT JOIN ${latest_cases} t ON t.case_code = u.case_code
UNION ALL
SELECT case_code, style, case_type, date, url, status, location, 'kept', NULL
FROM ${latest_cases}
WHERE case_code NOT IN (SELECT case_code FROM updates)
