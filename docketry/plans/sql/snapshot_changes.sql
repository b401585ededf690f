WITH steps AS (
    SELECT case_year, snapshot_date AS newer,
        lag(snapshot_date) OVER (PARTITION BY case_year ORDER BY snapshot_date) AS older
    FROM (SELECT DISTINCT case_year, snapshot_date FROM overview_history)
    QUALIFY older IS NOT NULL
), compared AS (
    SELECT case_year, newer AS snapshot_date, case_code, older AS previous_date,
        CASE WHEN a.snapshot_date IS NULL THEN 'added' WHEN b.snapshot_date IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        list_where(['style', 'case_type', 'date', 'url', 'status', 'location'], [
            a.style IS DISTINCT FROM b.style, a.case_type IS DISTINCT FROM b.case_type,
            a.date IS DISTINCT FROM b.date, a.url IS DISTINCT FROM b.url,
            a.status IS DISTINCT FROM b.status, a.location IS DISTINCT FROM b.location
        ]) AS changed_fields,
        a.status AS old_status, b.status AS new_status
    FROM (SELECT * FROM steps JOIN overview_history USING (case_year) WHERE snapshot_date = older) a
    FULL JOIN (
        SELECT * FROM steps JOIN overview_history USING (case_year) WHERE snapshot_date = newer
    ) b USING (case_year, newer, older, case_code)
)
SELECT * REPLACE (CASE WHEN change = 'changed' THEN changed_fields ELSE [] END AS changed_fields)
FROM compared
WHERE change <> 'changed' OR len(changed_fields) > 0
