WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY case_code, case_year ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY case_code, case_year, status ORDER BY snapshot_date)
            AS run
    FROM overview_history
), periods AS (
    SELECT case_code, case_year, status, min(snapshot_date) AS valid_from, count(*) AS n_sightings
    FROM islands
    GROUP BY case_code, case_year, status, run
)
SELECT case_code, case_year, (row_number() OVER w)::INT AS version, status, valid_from,
    lead(valid_from) OVER w AS valid_to, n_sightings, valid_to IS NULL AS is_current
FROM periods
WINDOW w AS (PARTITION BY case_code, case_year ORDER BY valid_from)
