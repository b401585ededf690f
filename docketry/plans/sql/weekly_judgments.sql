WITH counts AS (SELECT * FROM ${stream_weekly_judgments} WHERE location = 'Multnomah'),
cells AS (
    SELECT location, week, unnest((SELECT list(DISTINCT judgment_type) FROM counts))
        AS judgment_type
    FROM (SELECT DISTINCT location, week FROM counts)
)
SELECT * FROM cells LEFT JOIN counts USING (location, week, judgment_type)
