-- The months that filing_forecast predicts, with their filings and those of a year before.
WITH months AS (
    SELECT location, unnest([DATE '2022-09-01', DATE '2022-10-01', DATE '2022-11-01']) AS month
    FROM ${latest_cases}
    WHERE filed BETWEEN '2020-01-01' AND '2022-08-31'
    GROUP BY location
)
SELECT location, month, count(*) FILTER (date_trunc('month', filed) = month) AS actual,
    count(*) FILTER (date_trunc('month', filed) = month - INTERVAL 1 YEAR) AS year_before
FROM months
JOIN ${latest_cases} USING (location)
GROUP BY ALL
