SELECT snapshot_date, case_code, bool_or(kind = 'overview') AS has_overview,
    max(overview.status) FILTER (kind = 'overview') AS status,
    count(*) FILTER (kind = 'party') AS n_parties, count(*) FILTER (kind = 'lawyer') AS n_lawyers,
    count(*) FILTER (kind = 'judgment') AS n_judgments, count(*) FILTER (kind = 'event')
        AS n_events,
    coalesce(sum(n_rows) FILTER (kind = 'file'), 0)::BIGINT AS n_files
FROM ${routed_records}
WHERE n_rows > 0
GROUP BY ALL
