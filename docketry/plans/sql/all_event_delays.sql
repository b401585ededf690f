-- The delays of which approx_event_delays estimates percentiles.
SELECT location, lower(trim(title, ' ')) AS step, list(day - filed) AS delays
FROM ${dated_events}
JOIN ${latest_cases} USING (case_code)
WHERE location IS NOT NULL AND title IS NOT NULL AND day - filed IS NOT NULL
GROUP BY ALL
