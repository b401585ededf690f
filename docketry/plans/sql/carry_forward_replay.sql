-- A run exports a case as it stood in the last run, up to that one, in which it was fresh.
WITH runs AS (SELECT DISTINCT snapshot_date AS run_date FROM overview_history),
latest AS (
    SELECT run_date, case_year, max(snapshot_date) AS snapshot_date
    FROM runs JOIN overview_history ON snapshot_date <= run_date
    GROUP BY ALL
), fresh AS (SELECT * FROM latest JOIN overview_history USING (case_year, snapshot_date)),
exported AS (
    SELECT r.run_date, f.case_year, f.snapshot_date, f.status, f.run_date < r.run_date AS carried
    FROM runs r JOIN fresh f ON f.run_date <= r.run_date
    QUALIFY f.run_date = max(f.run_date) OVER (PARTITION BY r.run_date, f.case_code)
)
SELECT run_date, case_year, count(*) FILTER (NOT carried) AS n_fresh,
    count(*) FILTER (carried) AS n_carried, count(*) FILTER (status = 'Open') AS n_open,
    min(snapshot_date) FILTER (carried) AS oldest_carried
FROM exported
GROUP BY ALL
