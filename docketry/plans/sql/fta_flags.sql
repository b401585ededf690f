SELECT case_code,
    bool_or((result IN ('FTA - Default', 'Failure to Appear')) IS TRUE)::INT AS fta,
    bool_or((result = 'FTA - Default') IS TRUE)::INT AS fta_default,
    (first(missed ORDER BY case_year, id) FILTER (title ILIKE '%hearing%') IS TRUE)::INT
        AS fta_first
FROM ${dated_events}
WHERE case_code IS NOT NULL
GROUP BY case_code
