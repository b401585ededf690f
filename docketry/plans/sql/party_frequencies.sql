-- The true counts of all names, of which approx_frequent_parties finds the frequent ones.
SELECT party_side, name_key, count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY party_side)::BIGINT AS n_side
FROM ${keyed_parties}
WHERE party_side IN ('Defendant', 'Plaintiff', 'Agent') AND name_key IS NOT NULL
GROUP BY party_side, name_key
