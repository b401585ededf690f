SELECT location, officer, count(*) AS n_hearings, count(DISTINCT case_code) AS n_cases,
    count(*) FILTER (missed) AS n_defaults, n_defaults / n_hearings AS default_rate,
    sum(n_defaults) OVER court / sum(n_hearings) OVER court AS court_rate
FROM ${dated_events}
JOIN ${latest_cases} USING (case_code)
WHERE title ILIKE 'hearing%' AND canceled IS NULL AND result IS NOT NULL AND location IS NOT NULL
GROUP BY location, officer
WINDOW court AS (PARTITION BY location)
