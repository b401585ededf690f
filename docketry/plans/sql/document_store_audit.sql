WITH uses AS (
    SELECT path, count(*) AS n_uses, count(DISTINCT case_code) AS n_codes
    FROM case_files WHERE path IS NOT NULL GROUP BY path
)
SELECT path,
    CASE WHEN content IS NULL THEN 'missing' WHEN octet_length(content) = 0 THEN 'empty'
        WHEN n_uses IS NULL THEN 'unreferenced' ELSE 'ok' END AS state,
    coalesce(n_uses, 0) AS n_references, coalesce(n_codes, 0) AS n_cases,
    octet_length(content) AS n_bytes,
    CASE WHEN n_bytes > 0 THEN min(path) OVER (PARTITION BY content) END AS first_copy
FROM court_documents
FULL JOIN uses USING (path)
