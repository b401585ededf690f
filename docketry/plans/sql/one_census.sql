-- One census row per name, that of the least geoid.
SELECT DISTINCT ON (nam) * FROM census ORDER BY geoid
