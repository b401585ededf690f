WITH split AS (
    SELECT file_name, row_no,
        regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_quoted,
        list_transform(
            regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
            lambda f: CASE WHEN f IN ('', 'NA', '"NA"') THEN NULL
                WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS parts
    FROM last_export
    WHERE row_no <> 0
)
SELECT file_name, row_no,
    (well_quoted
        AND len(parts) = CASE file_name
            WHEN 'case_overviews.csv' THEN 8 WHEN 'case_parties.csv' THEN 8
            WHEN 'lawyers.csv' THEN 7 WHEN 'judgments.csv' THEN 7 WHEN 'events.csv' THEN 15 END
        AND (file_name = 'case_overviews.csv'
            OR regexp_full_match(parts[2], '[+-]?\d+') AND try_cast(parts[2] AS BIGINT) IS NOT NULL)
        AND (file_name <> 'lawyers.csv' OR coalesce(parts[7], 'TRUE') IN ('TRUE', 'FALSE'))
    ) IS TRUE AS accepted,
    CASE WHEN accepted THEN parts[2:] END AS fields
FROM split
