WITH children AS (
    SELECT table_name, case_code FROM ${stored_codes} WHERE table_name <> 'case_overviews'
    UNION ALL SELECT 'case_files', case_code FROM case_files
), child_tables AS (
    SELECT unnest(['case_parties', 'lawyers', 'judgments', 'case_events', 'case_files']) AS name
)
SELECT name AS table_name, 'null_case_code' AS check_name, count(c.table_name) AS n_rows,
    count(c.table_name) - count(case_code) AS n_failed
FROM child_tables LEFT JOIN children c ON c.table_name = name GROUP BY name
UNION ALL
SELECT name, 'orphan', count(table_name),
    count(case_code) FILTER (case_code NOT IN (SELECT case_code FROM case_overviews))
FROM child_tables LEFT JOIN children ON table_name = name GROUP BY name
UNION ALL
SELECT 'case_overviews', 'bad_date', count(*), count(*) - count(filed) FROM ${dated_overviews}
UNION ALL
SELECT 'judgments', 'bad_date', count(*), count(*) - count(day) FROM ${dated_judgments}
UNION ALL
SELECT 'case_events', 'bad_date', count(*), count(*) - count(day) FROM ${dated_events}
UNION ALL
SELECT 'case_overviews', 'repeated_case', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) OVER (PARTITION BY case_code) AS n FROM case_overviews)
UNION ALL
SELECT 'case_overviews', 'no_defendant', count(*), count(*) FILTER (NOT EXISTS (
    SELECT 1 FROM case_parties p WHERE p.case_code = o.case_code AND p.party_side = 'Defendant'))
FROM case_overviews o
UNION ALL
SELECT 'lawyers', 'unmatched_party', count(*), count(*) FILTER (NOT EXISTS (
    SELECT 1 FROM case_parties p WHERE p.case_code = l.case_code AND p.name = l.party_name))
FROM lawyers l
