-- Every event with its parsed date and whether its result is a failure to appear.
SELECT *,
    try_strptime(regexp_extract(date, '^ *(\d\d?/\d\d?/\d{4})', 1), '%m/%d/%Y')::DATE AS day,
    regexp_matches(result, '(?i)fta|failure to appear') IS TRUE AS missed
FROM case_events
