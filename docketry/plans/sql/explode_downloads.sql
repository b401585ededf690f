WITH records AS (SELECT DISTINCT ON (record_id) * FROM scraped_records WHERE kind = 'file'),
arrived AS (
    SELECT record_id, snapshot_date, case_code, generate_subscripts(files, 1)::INT AS position,
        unnest(files).url AS url, unnest(files).path AS path, true AS downloaded
    FROM records
)
SELECT * FROM arrived
UNION ALL
SELECT DISTINCT record_id, snapshot_date, case_code, NULL, url, NULL, false
FROM (SELECT *, unnest(file_urls) AS url FROM records) wanted
ANTI JOIN arrived USING (record_id, url)
WHERE url IS NOT NULL
