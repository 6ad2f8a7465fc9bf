-- Lenient vote counts.
SELECT 'H' AS cand_office, candidatevotes, TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS votes FROM house_results
UNION ALL
SELECT 'S', candidatevotes, TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) FROM senate_results
UNION ALL
SELECT 'P', candidatevotes, TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) FROM president_results
