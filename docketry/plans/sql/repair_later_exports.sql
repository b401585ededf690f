-- Taking the bad run back late leaves the same exports after it as taking it back at once.
SELECT run_date, table_name, case_code, n_rows
FROM ${retract_published_run}
WHERE store = 'export' AND run_date > DATE '2023-01-01'
