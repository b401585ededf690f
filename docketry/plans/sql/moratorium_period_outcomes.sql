WITH periods (period, first_day, last_day) AS (VALUES
    ('before', DATE '2020-01-01', DATE '2020-03-21'),
    ('during', DATE '2020-03-22', DATE '2021-06-30'),
    ('after', DATE '2021-07-01', DATE '2022-12-18')
), counts AS (
    SELECT location, period, count(*) FILTER (filed BETWEEN first_day AND last_day) AS n_cases,
        n_cases / (last_day - first_day + 1) AS per_day,
        avg(judgment_general) FILTER (filed BETWEEN first_day AND last_day) AS eviction_share,
        avg(judgment_dismissal) FILTER (filed BETWEEN first_day AND last_day) AS dismissal_share
    FROM ${case_facts}
    JOIN periods ON location IS NOT NULL AND filed BETWEEN '2020-01-01' AND '2022-12-18'
    GROUP BY location, period, first_day, last_day
)
SELECT location, c.period, c.n_cases, c.per_day, c.per_day / nullif(b.per_day, 0) AS pace_ratio,
    c.eviction_share, c.dismissal_share
FROM counts c
JOIN counts b USING (location)
WHERE b.period = 'before'
