WITH cases AS (
    SELECT location, filed,
        (SELECT min(day) FROM ${dated_judgments} j WHERE j.case_code = c.case_code AND day >= filed)
            AS decided
    FROM ${latest_cases} c
    WHERE location IS NOT NULL AND filed IS NOT NULL
), weeks AS (
    SELECT location,
        unnest(generate_series(DATE '2019-12-29', DATE '2022-12-18', INTERVAL 7 DAY))::DATE AS week
    FROM (SELECT DISTINCT location FROM cases)
)
SELECT location, week,
    count(*) FILTER (filed BETWEEN week AND week + 6) AS n_filed,
    count(*) FILTER (decided BETWEEN week AND week + 6) AS n_decided,
    count(*) FILTER (filed <= week + 6 AND (decided <= week + 6) IS NOT TRUE) AS backlog
FROM weeks
JOIN cases USING (location)
GROUP BY ALL
