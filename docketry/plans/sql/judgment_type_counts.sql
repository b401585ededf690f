SELECT case_code, 'case_type_' || coalesce(case_type, 'NA') AS column_name, count(*) AS n
FROM judgments
WHERE case_code IS NOT NULL
GROUP BY ALL
