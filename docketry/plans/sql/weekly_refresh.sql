-- The flat file over consolidated tables. Carried rows get a year that sorts after all others.
WITH carried AS MATERIALIZED (SELECT *, 2147483647 AS last_year FROM ${carried_records}),
case_overviews AS (
    SELECT * FROM case_overviews
    UNION ALL SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], 100000 + row_no
    FROM carried WHERE table_name = 'case_overviews'
), case_parties AS (
    SELECT * FROM case_parties
    UNION ALL SELECT row_no, f[2], f[3], f[4], f[5], f[6], f[7], last_year
    FROM carried WHERE table_name = 'case_parties'
), lawyers AS (
    SELECT * FROM lawyers
    UNION ALL SELECT row_no, f[2], f[3], f[4], f[5], f[6] = 'TRUE', last_year
    FROM carried WHERE table_name = 'lawyers'
), judgments AS (
    SELECT * FROM judgments
    UNION ALL SELECT row_no, f[2], f[3], f[4], f[5], f[6], last_year
    FROM carried WHERE table_name = 'judgments'
), case_events AS (
    SELECT * FROM case_events
    UNION ALL SELECT row_no, f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12],
        f[13], f[14], last_year
    FROM carried WHERE table_name = 'case_events'
)
SELECT * FROM ${flat_file}
