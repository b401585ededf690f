SELECT case_year,
    CASE WHEN case_year = 2022 THEN DATE '2022-12-18' ELSE DATE '2022-11-12' END AS snapshot_date,
    count(*) AS n_cases, count(*) FILTER (status = 'Open') AS n_open, true AS is_current
FROM case_overviews
GROUP BY case_year
