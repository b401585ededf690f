WITH pairs AS (
    SELECT p.case_code, p.party_side AS side, p.name AS party, l.name AS lawyer,
        row_number() OVER (ORDER BY p.case_year, p.id, l.case_year, l.id) AS place
    FROM lawyers l
    JOIN case_parties p ON l.case_code = p.case_code AND l.party_name IS NOT DISTINCT FROM p.name
    WHERE p.party_side IN ('Defendant', 'Plaintiff')
), firsts AS (
    SELECT case_code, side, place,
        CASE WHEN place = min(place) OVER (PARTITION BY case_code, side, party)
            THEN coalesce(party, 'NA') END AS new_party,
        CASE WHEN place = min(place) OVER (PARTITION BY case_code, side, lawyer)
            THEN coalesce(lawyer, 'NA') END AS new_lawyer
    FROM pairs
)
SELECT case_code,
    string_agg(new_party, '; ' ORDER BY place) FILTER (side = 'Defendant') AS tenant_parties,
    string_agg(new_lawyer, '; ' ORDER BY place) FILTER (side = 'Defendant') AS tenant_lawyer,
    string_agg(new_party, '; ' ORDER BY place) FILTER (side = 'Plaintiff') AS landlord_parties,
    string_agg(new_lawyer, '; ' ORDER BY place) FILTER (side = 'Plaintiff') AS landlord_lawyer
FROM firsts
GROUP BY case_code
