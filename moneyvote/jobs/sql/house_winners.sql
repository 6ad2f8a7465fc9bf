-- House winner flags.
WITH house_gen AS (
    SELECT year, state, state_po, state_fips, office, district, stage, runoff, special, candidate, party, writein, mode, candidatevotes, totalvotes, unofficial, version, 'H' AS cand_office,
           split_part(candidate, ' ', 1) AS cand_first_name,
           string_split(candidate, ' ')[-1] AS cand_last_name,
           TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS v
    FROM house_results
    WHERE stage = 'gen'
),
house_max AS (
    SELECT state, district, year, max(v) AS mx
    FROM house_gen
    WHERE state IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL
    GROUP BY state, district, year
),
house_winners AS (
    SELECT g.* EXCLUDE (v),
           CAST(CASE WHEN g.v IS NOT NULL AND g.v = m.mx THEN 1 ELSE 0 END AS INTEGER) AS is_winner
    FROM house_gen g LEFT JOIN house_max m ON g.state = m.state AND g.district = m.district AND g.year = m.year
)
SELECT year, state, state_po, state_fips, office, district, stage, runoff, special, candidate, party, writein, mode, candidatevotes, totalvotes, unofficial, version, cand_office, cand_first_name, cand_last_name, is_winner FROM house_winners
