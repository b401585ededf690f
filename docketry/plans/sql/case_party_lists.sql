WITH parties AS (
    SELECT *, coalesce(name, 'NA') AS shown,
        row_number() OVER (PARTITION BY case_code, party_side, addr ORDER BY case_year, id) AS nth
    FROM case_parties
    WHERE case_code IS NOT NULL AND party_side IN ('Defendant', 'Plaintiff', 'Agent')
), lists AS (
    SELECT case_code,
        string_agg(shown, '; ' ORDER BY case_year, id)
            FILTER (party_side = 'Plaintiff') AS plaintiff_name,
        string_agg(shown, '; ' ORDER BY case_year, id)
            FILTER (party_side = 'Defendant') AS defendant_names,
        string_agg(coalesce(addr, 'NA'), '; ' ORDER BY case_year, id)
            FILTER (party_side = 'Defendant' AND nth = 1) AS defendant_addr,
        string_agg(shown, '; ' ORDER BY case_year, id) FILTER (party_side = 'Agent') AS agent_name
    FROM parties
    GROUP BY case_code
)
SELECT *,
    regexp_extract(defendant_addr, '[^ ]*$') AS zip,
    regexp_extract(defendant_names, '(?s)^(.*?)(?:[,;] |$)', 1) AS head_last_name,
    coalesce(regexp_extract(defendant_names, '(?s)[,;] (.*?)(?:[,;] |$)', 1), '')
        AS head_first_name,
    coalesce(regexp_extract(defendant_names, '(?s)[,;] .*?[,;] (.*)', 1), '') AS other_party
FROM lists
