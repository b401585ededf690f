-- What the files hold if the bad run is never made. An export has each case's rows as of the latest
-- run that had any. Rows with the code 'NA' come back without one, and are carried like those.
WITH snapshots AS (
    SELECT snapshot_date AS run_date, target AS table_name, case_code, sum(n_rows)::BIGINT AS n_rows
    FROM ${routed_records}
    WHERE n_rows > 0 AND snapshot_date <> DATE '2023-01-01'
    GROUP BY ALL
), runs AS (
    SELECT DISTINCT snapshot_date AS day FROM scraped_records WHERE day <> DATE '2023-01-01'
)
SELECT 'snapshot' AS store, * FROM snapshots
UNION ALL
SELECT 'export', day, table_name, nullif(case_code, 'NA'), sum(n_rows)::BIGINT
FROM snapshots s
JOIN runs ON run_date <= day
WHERE table_name <> 'case_files' AND NOT EXISTS (
    SELECT 1 FROM snapshots later
    WHERE later.table_name = s.table_name AND later.run_date > s.run_date AND later.run_date <= day
        AND later.case_code IS NOT DISTINCT FROM nullif(s.case_code, 'NA'))
GROUP BY ALL
