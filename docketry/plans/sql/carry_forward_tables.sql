SELECT table_name, case_code, count(*) AS n_rows, false AS carried FROM ${stored_codes} GROUP BY ALL
UNION ALL
SELECT table_name, case_code, count(*), true FROM ${carried_records} GROUP BY ALL
