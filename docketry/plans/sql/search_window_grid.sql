WITH courts AS (
    SELECT location, unnest([2020, 2021, 2022]) AS search_year
    FROM (SELECT DISTINCT location FROM case_overviews WHERE location IS NOT NULL)
), searches AS (
    SELECT '15_day' AS scheme, search_year, location,
        make_date(search_year, 1, 1) + 15 * n::INT AS window_start, window_start + 14 AS window_end
    FROM (SELECT *, unnest(range(25)) AS n FROM courts)
    UNION ALL
    SELECT 'month', search_year, location, make_date(search_year, n, 1)
        AS day_one, last_day(day_one)
    FROM (SELECT *, unnest(range(1, 13)) AS n FROM courts)
)
SELECT s.*, count(o.case_code) AS n_cases
FROM searches s
LEFT JOIN ${dated_overviews} o
    ON o.location = s.location AND left(o.case_code, 4) = (s.search_year % 100) || 'LT'
    AND o.filed BETWEEN s.window_start AND s.window_end
GROUP BY ALL
