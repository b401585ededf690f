WITH landlords AS (
    SELECT name_key, count(DISTINCT case_code) AS n_cases
    FROM ${keyed_parties}
    WHERE party_side = 'Plaintiff' AND length(name_key) >= 10
    GROUP BY name_key
), measured AS (
    -- DuckDB counts edits in bytes, so each pair's wide letters first become capitals, which keys
    -- never hold.
    SELECT a.name_key AS key_a, b.name_key AS key_b, a.n_cases AS n_cases_a, b.n_cases AS n_cases_b,
        regexp_replace(key_a || key_b, '[[:ascii:]]+', '', 'g') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow,
        levenshtein(translate(key_a, wide, narrow), translate(key_b, wide, narrow)) AS distance
    FROM landlords a
    JOIN landlords b
        ON a.name_key < b.name_key AND abs(length(a.name_key) - length(b.name_key)) <= 2
)
SELECT key_a, key_b, distance::INT AS distance, n_cases_a, n_cases_b
FROM measured WHERE distance <= 2
