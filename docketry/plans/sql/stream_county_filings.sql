WITH latest AS (
    SELECT DISTINCT ON (case_code) *
    FROM ${dated_history} ORDER BY snapshot_date DESC, case_year DESC
)
SELECT location, count(*) AS filings, count(*) FILTER (status = 'Open') AS open_cases,
    100 * count(*) / nullif(rentrunts, 0) AS filing_rate
FROM latest
LEFT JOIN ${one_census} ON nam = location
WHERE filed >= '2022-01-01'
GROUP BY location, rentrunts
