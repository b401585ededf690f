WITH last_seen AS (
    SELECT *, min(snapshot_date) OVER w AS first_seen, count(*) OVER w AS n_sightings
    FROM overview_history
    WHERE case_code NOT IN (SELECT case_code FROM case_overviews)
    WINDOW w AS (PARTITION BY case_code)
    QUALIFY row_number() OVER (PARTITION BY case_code
        ORDER BY snapshot_date DESC, case_year DESC) = 1
)
SELECT case_code, case_year, first_seen, snapshot_date AS last_seen, n_sightings,
    (SELECT count(DISTINCT h.snapshot_date) FROM overview_history h
        WHERE h.case_year = s.case_year AND h.snapshot_date > s.snapshot_date) AS n_missed,
    status, location
FROM last_seen s
