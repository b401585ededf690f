WITH months AS (
    SELECT location,
        unnest(generate_series(DATE '2020-01-01', DATE '2022-12-01', INTERVAL 1 MONTH))::DATE
            AS month
    FROM (SELECT DISTINCT location FROM ${latest_cases} WHERE location IS NOT NULL)
), counts AS (
    SELECT m.location, m.month, count(c.case_code) AS filings
    FROM months m
    LEFT JOIN ${latest_cases} c
        ON c.location = m.location AND date_trunc('month', c.filed) = m.month
    GROUP BY ALL
)
SELECT location, month, filings,
    CASE WHEN month >= '2020-12-01' THEN sum(filings) OVER (w ROWS 11 PRECEDING) END::BIGINT
        AS filings_12m,
    filings - lag(filings, 12) OVER w AS year_change,
    100 * filings_12m / nullif(rentrunts, 0) AS annual_rate
FROM counts
LEFT JOIN ${one_census} ON nam = location
WINDOW w AS (PARTITION BY location ORDER BY month)
