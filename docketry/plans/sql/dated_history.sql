-- Every archived listing with its parsed filing date.
SELECT *, try_strptime(regexp_extract(date, '^ *(\d\d?/\d\d?/\d{4})', 1), '%m/%d/%Y')::DATE AS filed
FROM overview_history
