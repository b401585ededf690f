SELECT page_id, url, kind,
    CASE WHEN (kind IN ('search', 'detail', 'documents')) IS NOT TRUE THEN 'unknown_kind'
        WHEN html IS NULL OR regexp_full_match(html, '[ \t\r\n]*') THEN 'empty'
        WHEN html NOT ILIKE '%</html>%' THEN 'truncated'
        WHEN NOT regexp_matches(
            regexp_replace(
                html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)|="[^"]*"|=''[^'']*''',
                '', 'g'),
            '(?i)<table[\s/>]') THEN 'no_table' END AS error
FROM court_pages
WHERE error IS NOT NULL
