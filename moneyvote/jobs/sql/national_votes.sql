-- National presidential votes.
WITH pres_rows AS (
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
SELECT * FROM national
