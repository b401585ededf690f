WITH found AS (
    SELECT case_year, snapshot_date, location,
        filed - ((dayofyear(filed) - 1) % 15)::INT AS window_start, count(*) AS n
    FROM ${dated_history}
    WHERE location IS NOT NULL AND filed IS NOT NULL
    GROUP BY ALL
), best AS (
    SELECT s.case_year, s.snapshot_date, f.location, f.window_start, max(f.n) AS n_best_before
    FROM (SELECT DISTINCT case_year, snapshot_date FROM overview_history) s
    JOIN found f ON f.case_year = s.case_year AND f.snapshot_date < s.snapshot_date
    GROUP BY ALL
)
SELECT case_year, snapshot_date, location, window_start, coalesce(n, 0) AS n_cases, n_best_before
FROM best
LEFT JOIN found USING (case_year, snapshot_date, location, window_start)
WHERE 2 * n_cases < n_best_before
