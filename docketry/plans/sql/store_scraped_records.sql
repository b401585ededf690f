SELECT snapshot_date, target, outcome, count(*) AS n_records, sum(n_rows)::BIGINT AS n_rows
FROM ${routed_records}
GROUP BY ALL
