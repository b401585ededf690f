SELECT case_year, snapshot_date, count(*) AS n_cases, count(*) FILTER (status = 'Open') AS n_open,
    snapshot_date = max(snapshot_date) OVER (PARTITION BY case_year) AS is_current
FROM overview_history
WHERE NOT (case_year = 2022 AND snapshot_date = '2022-12-10')
GROUP BY case_year, snapshot_date
