WITH moves AS (
    SELECT case_code, lower(trim(title, ' ')) AS from_step,
        lead(lower(trim(title, ' '))) OVER w AS to_step, lead(day) OVER w - day AS days
    FROM ${dated_events}
    WHERE case_code IS NOT NULL AND title IS NOT NULL AND day IS NOT NULL
    WINDOW w AS (PARTITION BY case_code ORDER BY day, case_year, id)
)
SELECT from_step, to_step, count(*) AS n_transitions, count(DISTINCT case_code) AS n_cases,
    avg(days) AS mean_days, count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share
FROM moves
WHERE to_step IS NOT NULL
GROUP BY from_step, to_step
