-- Every judgment with its parsed date and whether it was vacated or set aside.
SELECT *,
    try_strptime(regexp_extract(date, '^ *(\d\d?/\d\d?/\d{4})', 1), '%m/%d/%Y')::DATE AS day,
    regexp_matches(decision, '(?i)vacated|set aside|set-aside') IS TRUE AS undone
FROM judgments
