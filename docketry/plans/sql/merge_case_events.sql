WITH feed AS (
    SELECT DISTINCT 'feed' AS source, 2022 AS case_year, record_id AS id, case_code,
        event.date, event.title, event.result
    FROM scraped_records
    WHERE kind = 'event' AND case_code IS NOT NULL AND event IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY case_code)
)
SELECT * FROM feed
UNION ALL
SELECT 'stored', case_year, id, case_code, date, title, result
FROM case_events ANTI JOIN feed USING (case_code)
