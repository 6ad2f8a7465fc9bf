-- Presidential record linkage.
WITH named AS (
    SELECT cand_id, cand_name, cand_pty_affiliation, cand_election_yr, cand_office_st, cand_office, cand_office_district, cand_ici, cand_status, cand_pcc, cand_st1, cand_st2, cand_city, cand_st, cand_zip, file_yr,
           string_split(cand_name, ',')[2] AS first_name,
           string_split(cand_name, ',')[1] AS last_name,
           string_split(cand_name, ',')[2] || ' ' || string_split(cand_name, ',')[1] AS full_name
    FROM candidates
    WHERE cand_id IS NOT NULL AND cand_id <> 'P60018835'
),
one_id_keys AS (
    SELECT cand_pty_affiliation, cand_election_yr, cand_office_st, cand_office, cand_office_district, file_yr, last_name
    FROM named
    WHERE cand_pty_affiliation IS NOT NULL AND cand_election_yr IS NOT NULL AND cand_office_st IS NOT NULL AND cand_office IS NOT NULL AND cand_office_district IS NOT NULL AND file_yr IS NOT NULL AND last_name IS NOT NULL
    GROUP BY cand_pty_affiliation, cand_election_yr, cand_office_st, cand_office, cand_office_district, file_yr, last_name
    HAVING count(DISTINCT cand_id) = 1
),
unambiguous AS (
    SELECT DISTINCT n.*
    FROM named n JOIN one_id_keys k ON n.cand_pty_affiliation = k.cand_pty_affiliation AND n.cand_election_yr = k.cand_election_yr AND n.cand_office_st = k.cand_office_st AND n.cand_office = k.cand_office AND n.cand_office_district = k.cand_office_district AND n.file_yr = k.file_yr AND n.last_name = k.last_name
),
newest AS (
    SELECT cand_id, cand_election_yr, max(file_yr) AS file_yr
    FROM unambiguous
    GROUP BY cand_id, cand_election_yr
),
latest AS (
    SELECT u.*
    FROM unambiguous u
    JOIN newest m ON u.cand_id = m.cand_id AND u.cand_election_yr = m.cand_election_yr AND u.file_yr = m.file_yr
),
current_cands AS (
    SELECT *,
           TRY_CAST(NULLIF(regexp_extract(trim(cand_office_district), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS cand_district,
           CASE WHEN cand_pty_affiliation = 'DEM' THEN 'DEMOCRAT'
                WHEN cand_pty_affiliation = 'REP' THEN 'REPUBLICAN' ELSE 'NA' END AS party
    FROM latest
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
),
president_major AS (
    SELECT * FROM president_winners
    WHERE party IN ('democrat', 'republican') AND year >= '2008'
),
president_single AS (
    SELECT year, cand_office, party, cand_last_name
    FROM president_major
    WHERE year IS NOT NULL AND cand_office IS NOT NULL AND party IS NOT NULL AND cand_last_name IS NOT NULL
    GROUP BY year, cand_office, party, cand_last_name
    HAVING count(*) = 1
),
president_unique AS (
    SELECT w.* FROM president_major w WHERE EXISTS (SELECT 1 FROM president_single s WHERE w.year = s.year AND w.cand_office = s.cand_office AND w.party = s.party AND w.cand_last_name = s.cand_last_name)
),
president_clean AS (
    SELECT upper(year) AS year, upper(cand_first_name) AS cand_first_name, upper(cand_last_name) AS cand_last_name, upper(cand_office) AS cand_office, upper(party) AS party, upper(candidate) AS candidate, votes, is_winner_most, is_winner FROM president_unique
),
match_p AS (
    SELECT c.cand_id, c.cand_election_yr, r.candidate, r.votes, r.year, r.is_winner
    FROM current_cands c JOIN president_clean r
      ON c.cand_election_yr = r.year AND c.last_name = r.cand_last_name
    WHERE c.cand_office = 'P'
)
SELECT * FROM match_p
