SELECT h.*, source_rank
FROM overview_history h
JOIN (VALUES (2020, DATE '2022-09-03', 0), (2021, DATE '2022-06-04', 1),
    (2022, DATE '2022-12-03', 2))
    AS listed (case_year, snapshot_date, source_rank) USING (case_year, snapshot_date)
