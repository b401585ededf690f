SELECT case_code, regexp_extract(path, '[^/]*$') AS file_name, path AS source_path,
    case_code || '/' || file_name AS target_path,
    octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM case_files
LEFT JOIN court_documents USING (path)
WHERE case_code IS NOT NULL AND path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_code, file_name ORDER BY case_year DESC, id DESC) = 1
