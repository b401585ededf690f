SELECT w.case_year, w.id, w.case_code, w.day AS writ_date, j.day AS judgment_date,
    j.case_type AS judgment_type, (w.day - j.day)::INT AS days_after, j.undone
FROM ${dated_events} w
LEFT JOIN ${dated_judgments} j ON j.case_code = w.case_code AND j.day <= w.day
WHERE w.title ILIKE 'writ -%'
QUALIFY row_number() OVER (
    PARTITION BY w.case_year, w.id ORDER BY j.day DESC, j.case_year DESC, j.id DESC) = 1
