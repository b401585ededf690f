SELECT make_timestamp(epoch_us(fetched_at) // 3600000000 * 3600000000) AS window_start, kind,
    count(*) AS n_pages, count(*) FILTER ((html ILIKE '%</html>%') IS NOT TRUE) AS n_broken,
    n_broken / n_pages AS broken_share, coalesce(sum(length(html)), 0)::BIGINT AS n_chars,
    make_timestamp(max(epoch_us(fetched_at))) AS last_fetched_at
FROM court_pages
GROUP BY window_start, kind
