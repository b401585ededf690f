-- One row per case: its listing of the greatest case year.
SELECT * FROM ${dated_overviews}
QUALIFY case_year = max(case_year) OVER (PARTITION BY case_code)
