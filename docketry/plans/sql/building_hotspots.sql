WITH homes AS (
    SELECT case_code, regexp_extract_all(lower(addr), '[^ \t\r\n\x{A0}]+') AS words,
        array_to_string(list_filter(words, lambda word, i:
            word NOT IN ('apt', 'unit') AND word NOT LIKE '#%'
            AND (i = 1 OR words[i - 1] NOT IN ('apt', 'unit'))), ' ') AS building
    FROM case_parties
    WHERE party_side = 'Defendant'
), counts AS (
    SELECT location, building, count(DISTINCT case_code) AS n_cases
    FROM homes JOIN ${latest_cases} USING (case_code)
    WHERE building <> '' AND location IS NOT NULL
    GROUP BY ALL
)
SELECT location,
    row_number() OVER (PARTITION BY location ORDER BY n_cases DESC, building)::INT AS position,
    building, n_cases
FROM counts
QUALIFY position <= 10
