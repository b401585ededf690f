-- The table, export file and case code of every row of the five case tables.
SELECT 'case_overviews' AS table_name, 'case_overviews.csv' AS file_name, case_code
FROM case_overviews
UNION ALL SELECT 'case_parties', 'case_parties.csv', case_code FROM case_parties
UNION ALL SELECT 'lawyers', 'lawyers.csv', case_code FROM lawyers
UNION ALL SELECT 'judgments', 'judgments.csv', case_code FROM judgments
UNION ALL SELECT 'case_events', 'events.csv', case_code FROM case_events
