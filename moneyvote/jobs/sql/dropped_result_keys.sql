-- Result keys dropped by the no-repeated-key rule.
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
senate_gen AS (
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
),
pres_rows AS (
    SELECT year, string_split(candidate, ' ')[-1] AS cand_first_name,
           replace(split_part(candidate, ' ', 1), ',', '') AS cand_last_name,
           'P' AS cand_office, party, candidate, TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS v
    FROM president_results
    WHERE TRY_CAST(NULLIF(regexp_extract(trim(year), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) >= 2008
),
national AS (
    SELECT year, cand_first_name, cand_last_name, cand_office, party, candidate,
           CAST(sum(v) AS BIGINT) AS votes
    FROM pres_rows
    GROUP BY ALL
),
year_max AS (
    SELECT year, max(votes) AS mx FROM national GROUP BY year
),
leaders AS (
    SELECT n.*, CAST(CASE WHEN n.votes IS NOT NULL AND n.votes = m.mx THEN 1 ELSE 0 END AS INTEGER) AS is_winner_most
    FROM national n LEFT JOIN year_max m ON n.year = m.year
),
president_winners AS (
    SELECT *, CAST(CASE WHEN (is_winner_most = 1 OR (year = '2016' AND cand_last_name = 'Trump' AND party = 'republican'))
                         AND cand_last_name IS NOT NULL AND cand_last_name <> 'Clinton' THEN 1 ELSE 0 END AS INTEGER) AS is_winner
    FROM leaders
)
SELECT * FROM (
    SELECT 'H' AS cand_office, year, state_po, office, district, party, cand_last_name, count(*) AS n_rows
    FROM house_winners WHERE party IN ('democrat', 'republican') AND year >= '2008'
    GROUP BY year, state_po, office, district, party, cand_last_name
    HAVING count(*) > 1 OR year IS NULL OR state_po IS NULL OR office IS NULL OR district IS NULL OR party IS NULL OR cand_last_name IS NULL
    UNION ALL
    SELECT 'S', year, state_po, office, NULL, party, cand_last_name, count(*)
    FROM senate_winners WHERE party IN ('democrat', 'republican') AND year >= '2008'
    GROUP BY year, state_po, office, party, cand_last_name
    HAVING count(*) > 1 OR year IS NULL OR state_po IS NULL OR office IS NULL OR party IS NULL OR cand_last_name IS NULL
    UNION ALL
    SELECT 'P', year, NULL, NULL, NULL, party, cand_last_name, count(*)
    FROM president_winners WHERE party IN ('democrat', 'republican') AND year >= '2008'
    GROUP BY year, party, cand_last_name
    HAVING count(*) > 1 OR year IS NULL OR party IS NULL OR cand_last_name IS NULL
)
