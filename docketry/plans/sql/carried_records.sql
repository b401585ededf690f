-- The accepted records of the last export whose case their stored table lacks.
WITH records AS (
    SELECT *, replace(replace(file_name, '.csv', ''), 'events', 'case_events') AS table_name,
        fields[CASE WHEN file_name = 'case_overviews.csv' THEN 1 ELSE 2 END] AS case_code
    FROM ${read_last_export}
    WHERE accepted
)
SELECT table_name, row_no, case_code, fields AS f
FROM records r
WHERE NOT EXISTS (
    SELECT 1 FROM ${stored_codes} s
    WHERE s.file_name = r.file_name AND s.case_code IS NOT DISTINCT FROM r.case_code)
