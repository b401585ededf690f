-- The whole flat file before the first scrape of the feed and after each. All editions are built at
-- once, by putting the date of the edition in front of every case code.
WITH feed AS MATERIALIZED (
    SELECT * FROM ${routed_records} WHERE outcome = 'stored' AND case_code IS NOT NULL
), held AS MATERIALIZED (
    SELECT snapshot_date AS since, kind, case_code, record_id AS id, 0 AS case_year,
        overview, party, lawyer, judgment, event
    FROM feed
    UNION ALL BY NAME SELECT 'overview' AS kind, case_code, case_year,
        struct_pack(style, case_type, date, url, status, location) AS overview FROM ${latest_cases}
    UNION ALL BY NAME SELECT 'party' AS kind, case_code, id, case_year,
        struct_pack(name, addr, "others", party_side, removed) AS party FROM case_parties
    UNION ALL BY NAME SELECT 'lawyer' AS kind, case_code, id, case_year,
        struct_pack(party_name, name, status, striked) AS lawyer FROM lawyers
    UNION ALL BY NAME SELECT 'judgment' AS kind, case_code, id, case_year,
        struct_pack(case_type, party, decision, date) AS judgment FROM judgments
    UNION ALL BY NAME SELECT 'event' AS kind, case_code, id, case_year,
        struct_pack(date, title, issued_date, signed_date, creation_date, status_date, status,
            officer, time, result, link, canceled) AS event FROM case_events
), standing AS MATERIALIZED (
    SELECT * REPLACE (edition || case_code AS case_code)
    FROM held
    JOIN (SELECT snapshot_date AS edition FROM scraped_records UNION SELECT DATE '0001-01-01')
        ON since IS NULL OR since <= edition
    QUALIFY since IS NOT DISTINCT FROM max(since) OVER (PARTITION BY edition, kind, held.case_code)
), case_overviews AS (
    SELECT case_code, overview.*, case_year FROM standing WHERE kind = 'overview'
), case_parties AS (
    SELECT id, case_code, party.*, case_year FROM standing WHERE kind = 'party'
), lawyers AS (
    SELECT id, case_code, lawyer.*, case_year FROM standing WHERE kind = 'lawyer'
), judgments AS (
    SELECT id, case_code, judgment.*, case_year FROM standing WHERE kind = 'judgment'
), case_events AS (
    SELECT id, case_code, event.*, case_year FROM standing WHERE kind = 'event'
)
SELECT case_code[:10]::DATE AS edition, * REPLACE (case_code[11:] AS case_code) FROM ${flat_file}
