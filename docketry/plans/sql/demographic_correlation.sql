WITH years AS (SELECT unnest([2020, 2021, 2022]) AS filing_year),
wanted AS (SELECT filing_year, unnest(['allpov', 'rentruntsp', 'poc']) AS measure FROM years),
points AS (
    SELECT filing_year, measure,
        CASE measure WHEN 'allpov' THEN allpov WHEN 'poc' THEN poc ELSE rentruntsp END AS x,
        CASE WHEN x IS NOT NULL THEN 100 * (
            SELECT count(*) FROM ${latest_cases} WHERE location = nam AND year(filed) = filing_year
        ) / rentrunts END AS rate
    FROM wanted
    LEFT JOIN census ON rentrunts > 0 AND nam <> 'Oregon'
)
SELECT filing_year, measure, count(x) AS n_counties,
    CASE WHEN min(x) < max(x) AND min(rate) < max(rate) THEN corr(rate, x) END AS correlation,
    CASE WHEN min(x) < max(x) THEN regr_slope(rate, x) END AS slope
FROM points
GROUP BY ALL
