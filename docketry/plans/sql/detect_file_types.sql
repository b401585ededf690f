SELECT path,
    CASE WHEN hex(content) LIKE '25504446%' THEN 'pdf'
        WHEN hex(content) LIKE '49492A00%' OR hex(content) LIKE '4D4D002A%' THEN 'tif'
        WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'png'
        WHEN hex(content) LIKE 'FFD8FF%' THEN 'jpg'
        WHEN hex(content) LIKE '504B0304%' THEN 'zip' END AS file_type,
    coalesce(path || '.' || file_type, path) AS typed_path,
    octet_length(content) AS n_bytes
FROM court_documents
