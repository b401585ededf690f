WITH sightings AS (
    SELECT DISTINCT ON (case_code, snapshot_date) case_code, snapshot_date, overview.status
    FROM scraped_records
    WHERE kind = 'overview' AND case_code IS NOT NULL AND overview IS NOT NULL
    ORDER BY record_id
)
SELECT case_code, snapshot_date, lag(snapshot_date) OVER w AS previous_date,
    lag(status) OVER w AS old_status, status AS new_status
FROM sightings
WINDOW w AS (PARTITION BY case_code ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND old_status IS DISTINCT FROM new_status
