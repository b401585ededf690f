WITH days AS (
    SELECT case_code, day, count(*) AS n, count(*) FILTER (title ILIKE 'hearing%') AS hearings,
        day - lag(day) OVER (PARTITION BY case_code ORDER BY day) AS gap
    FROM ${dated_events}
    WHERE case_code IS NOT NULL AND day IS NOT NULL
    GROUP BY case_code, day
), spells AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY case_code ORDER BY day) AS spell
    FROM days
)
SELECT case_code, min(day) AS first_date, max(day) AS last_date, sum(n)::BIGINT AS n_events,
    sum(hearings)::BIGINT AS n_hearings
FROM spells
GROUP BY case_code, spell
