SELECT zip, year(filed)::INT AS filing_year, count(*) AS n_cases,
    sum(judgment_general)::BIGINT AS n_evictions, count(DISTINCT location) AS n_locations
FROM ${case_facts}
LEFT JOIN ${case_zips} USING (case_code)
GROUP BY ALL
