-- Senate record linkage.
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
senate_major AS (
    SELECT * FROM senate_winners
    WHERE party IN ('democrat', 'republican') AND year >= '2008'
),
senate_single AS (
    SELECT year, state_po, office, party, cand_last_name
    FROM senate_major
    WHERE year IS NOT NULL AND state_po IS NOT NULL AND office IS NOT NULL AND party IS NOT NULL AND cand_last_name IS NOT NULL
    GROUP BY year, state_po, office, party, cand_last_name
    HAVING count(*) = 1
),
senate_unique AS (
    SELECT w.* FROM senate_major w WHERE EXISTS (SELECT 1 FROM senate_single s WHERE w.year = s.year AND w.state_po = s.state_po AND w.office = s.office AND w.party = s.party AND w.cand_last_name = s.cand_last_name)
),
senate_clean AS (
    SELECT upper(year) AS year, upper(state) AS state, upper(state_po) AS state_po, upper(state_fips) AS state_fips, upper(office) AS office, upper(district) AS district, upper(stage) AS stage, upper(special) AS special, upper(candidate) AS candidate, upper(party) AS party, upper(writein) AS writein, upper(mode) AS mode, upper(candidatevotes) AS candidatevotes, upper(totalvotes) AS totalvotes, upper(unofficial) AS unofficial, upper(version) AS version, upper(cand_office) AS cand_office, upper(cand_first_name) AS cand_first_name, upper(cand_last_name) AS cand_last_name, is_winner FROM senate_unique
),
match_s AS (
    SELECT c.cand_id, c.cand_election_yr, r.candidate, r.candidatevotes, r.totalvotes,
           r.year, r.special, r.office, r.stage, r.is_winner
    FROM current_cands c JOIN senate_clean r ON c.party = r.party AND c.cand_election_yr = r.year AND c.cand_office_st = r.state_po AND c.cand_office = r.cand_office AND c.last_name = r.cand_last_name
    WHERE c.cand_office = 'S'
)
SELECT * FROM match_s
