WITH RECURSIVE plaintiffs AS (
    SELECT * FROM ${keyed_parties} WHERE party_side = 'Plaintiff' AND name_key IS NOT NULL
), offices AS (SELECT DISTINCT name_key, addr_key FROM plaintiffs),
links AS (
    SELECT DISTINCT a.name_key AS one, b.name_key AS other
    FROM offices a JOIN offices b USING (addr_key)
), reached (origin, landlord_key) AS (
    SELECT name_key, name_key FROM offices
    UNION
    SELECT origin, other FROM reached JOIN links ON one = landlord_key WHERE origin < other
), members AS (SELECT landlord_key, min(origin) AS portfolio_key FROM reached GROUP BY ALL),
totals AS (
    SELECT portfolio_key, count(DISTINCT landlord_key) AS n_landlords,
        count(DISTINCT case_code) AS n_cases
    FROM members JOIN plaintiffs ON name_key = landlord_key
    GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (portfolio_key)
