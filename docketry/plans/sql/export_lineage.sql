-- Each run stacks its own scrape and carries those of the earlier runs that were not taken back.
WITH scrapes AS (
    SELECT snapshot_date, snapshot_date = DATE '2023-01-01' AS undone,
        count(DISTINCT case_code) FILTER (kind = 'overview') AS n_cases
    FROM scraped_records
    GROUP BY snapshot_date
)
SELECT run.snapshot_date AS run_date, if(run.undone, 'withdrawn', 'standing') AS state,
    2022 AS case_year, s.snapshot_date, s.snapshot_date < run.snapshot_date AS carried,
    if(s.undone, 0, s.n_cases) AS n_cases
FROM scrapes run
JOIN scrapes s
    ON s.snapshot_date = run.snapshot_date OR s.snapshot_date < run.snapshot_date AND NOT s.undone
