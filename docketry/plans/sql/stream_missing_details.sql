SELECT DISTINCT record_id, case_code, snapshot_date,
    make_timestamp(epoch_us(o.scraped_at)) AS scraped_at, overview.url
FROM scraped_records o
WHERE kind = 'overview' AND case_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM scraped_records d
    WHERE d.kind IN ('party', 'lawyer', 'judgment', 'event')
        AND d.case_code = o.case_code AND d.snapshot_date = o.snapshot_date
        AND epoch_us(d.scraped_at) - epoch_us(o.scraped_at) BETWEEN 0 AND 600000000)
