WITH hearings AS (
    SELECT *, try_cast(regexp_extract(time, '^(\d\d?):\d\d [AP]M', 1) AS INT) AS clock
    FROM ${dated_events}
    WHERE title ILIKE 'hearing%'
)
SELECT location, (dayofweek(day) + 1)::INT AS weekday,
    CASE WHEN clock BETWEEN 1 AND 12
        THEN clock % 12 + 12 * regexp_matches(time, '^\S+ PM')::INT END AS hour,
    count(*) AS n_hearings, count(canceled) AS n_canceled, count(*) FILTER (missed) AS n_fta
FROM hearings
LEFT JOIN ${latest_cases} USING (case_code)
GROUP BY ALL
