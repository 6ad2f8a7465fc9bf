-- Highest vote count per general-election race.
SELECT 'H' AS cand_office, state, district, year, max(TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT)) AS mx_votes
FROM house_results
WHERE stage = 'gen' AND state IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL
GROUP BY state, district, year
UNION ALL
SELECT 'S', state, NULL, year, max(TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT))
FROM senate_results
WHERE stage = 'gen' AND state IS NOT NULL AND year IS NOT NULL
GROUP BY state, year
