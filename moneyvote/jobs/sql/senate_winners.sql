-- Senate winner flags.
WITH senate_gen AS (
    SELECT year, state, state_po, state_fips, office, district, stage, special, candidate, party, writein, mode, candidatevotes, totalvotes, unofficial, version, 'S' AS cand_office,
           split_part(candidate, ' ', 1) AS cand_first_name,
           string_split(candidate, ' ')[-1] AS cand_last_name,
           TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS v
    FROM senate_results
    WHERE stage = 'gen'
),
senate_max AS (
    SELECT state, year, max(v) AS mx
    FROM senate_gen
    WHERE state IS NOT NULL AND year IS NOT NULL
    GROUP BY state, year
),
senate_winners AS (
    SELECT g.* EXCLUDE (v),
           CAST(CASE WHEN g.v IS NOT NULL AND g.v = m.mx THEN 1 ELSE 0 END AS INTEGER) AS is_winner
    FROM senate_gen g LEFT JOIN senate_max m ON g.state = m.state AND g.year = m.year
)
SELECT year, state, state_po, state_fips, office, district, stage, special, candidate, party, writein, mode, candidatevotes, totalvotes, unofficial, version, cand_office, cand_first_name, cand_last_name, is_winner FROM senate_winners
