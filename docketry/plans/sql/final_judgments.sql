WITH last_day AS (
    SELECT *, row_number() OVER (PARTITION BY case_code, day, case_type ORDER BY case_year, id)
        AS nth
    FROM ${dated_judgments}
    WHERE case_code IS NOT NULL AND NOT undone AND (case_type ILIKE '%supplemental%') IS NOT TRUE
    WINDOW w AS (PARTITION BY case_code)
    QUALIFY day = max(day) OVER w AND count(day) OVER w = count(*) OVER w
)
SELECT case_code, day AS max_date, count(*) AS n, count(*) FILTER (nth = 1) AS n_distinct,
    string_agg(coalesce(case_type, 'NA'), '; ' ORDER BY case_year, id) FILTER (nth = 1) AS judgment
FROM last_day
GROUP BY case_code, day
