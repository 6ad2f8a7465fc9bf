-- Cleaned House results.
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
),
house_major AS (
    SELECT * FROM house_winners
    WHERE party IN ('democrat', 'republican') AND year >= '2008'
),
house_single AS (
    SELECT year, state_po, office, district, party, cand_last_name
    FROM house_major
    WHERE year IS NOT NULL AND state_po IS NOT NULL AND office IS NOT NULL AND district IS NOT NULL AND party IS NOT NULL AND cand_last_name IS NOT NULL
    GROUP BY year, state_po, office, district, party, cand_last_name
    HAVING count(*) = 1
),
house_unique AS (
    SELECT w.* FROM house_major w WHERE EXISTS (SELECT 1 FROM house_single s WHERE w.year = s.year AND w.state_po = s.state_po AND w.office = s.office AND w.district = s.district AND w.party = s.party AND w.cand_last_name = s.cand_last_name)
),
house_clean AS (
    SELECT upper(year) AS year, upper(state) AS state, upper(state_po) AS state_po, upper(state_fips) AS state_fips, upper(office) AS office, upper(district) AS district, upper(stage) AS stage, upper(runoff) AS runoff, upper(special) AS special, upper(candidate) AS candidate, upper(party) AS party, upper(writein) AS writein, upper(mode) AS mode, upper(candidatevotes) AS candidatevotes, upper(totalvotes) AS totalvotes, upper(unofficial) AS unofficial, upper(version) AS version, upper(cand_office) AS cand_office, upper(cand_first_name) AS cand_first_name, upper(cand_last_name) AS cand_last_name, is_winner FROM house_unique
)
SELECT * FROM house_clean
