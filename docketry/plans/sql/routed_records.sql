-- Each distinct record of the feed with its target table, its outcome and the rows it stores.
SELECT *,
    CASE kind WHEN 'overview' THEN 'case_overviews' WHEN 'party' THEN 'case_parties'
        WHEN 'lawyer' THEN 'lawyers' WHEN 'judgment' THEN 'judgments'
        WHEN 'event' THEN 'case_events' WHEN 'file' THEN 'case_files' ELSE 'none' END AS target,
    CASE WHEN target = 'none' THEN 'unknown_kind'
        WHEN kind = 'file' AND files IS NULL THEN 'no_files'
        WHEN kind = 'overview' AND case_code IS NULL THEN 'null_key'
        WHEN kind = 'overview'
            AND record_id > min(record_id) OVER (PARTITION BY kind, snapshot_date, case_code)
            THEN 'duplicate_key'
        ELSE 'stored' END AS outcome,
    CASE WHEN outcome <> 'stored' THEN 0 WHEN kind = 'file' THEN len(files) ELSE 1 END AS n_rows
FROM (SELECT DISTINCT ON (record_id) * FROM scraped_records)
