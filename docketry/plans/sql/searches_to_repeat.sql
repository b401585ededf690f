SELECT right(case_year::VARCHAR, 2) || 'LT*' AS case_number, location,
    strftime(window_start, '%m/%d/%Y') AS filed_from,
    strftime(window_start + 14, '%m/%d/%Y') AS filed_until,
    n_best_before - n_cases AS n_missing
FROM ${scrape_coverage_gaps} g
WHERE snapshot_date = (
    SELECT max(snapshot_date) FROM overview_history h WHERE h.case_year = g.case_year)
