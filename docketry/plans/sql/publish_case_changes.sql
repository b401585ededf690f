WITH flat AS MATERIALIZED (
    SELECT edition, case_code, struct_pack(*COLUMNS(* EXCLUDE edition)) AS line
    FROM ${flat_file_editions}
), runs AS (
    SELECT day, lag(day, 1, DATE '0001-01-01') OVER (ORDER BY day) AS previous
    FROM (SELECT DISTINCT snapshot_date AS day FROM scraped_records)
), compared AS (
    SELECT day, old, new, coalesce(new, old) AS shown
    FROM (SELECT day, case_code, line AS old FROM flat JOIN runs ON edition = previous)
    FULL JOIN (SELECT day, case_code, line AS new FROM flat JOIN runs ON edition = day)
        USING (day, case_code)
    WHERE old IS DISTINCT FROM new
)
SELECT day AS snapshot_date,
    CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END
        AS change,
    list_filter(json_keys(to_json(shown)), lambda name:
        old IS NOT NULL AND new IS NOT NULL
        AND json_extract_string(to_json(old), name)
            IS DISTINCT FROM json_extract_string(to_json(new), name)) AS changed_columns,
    shown.*
FROM compared
