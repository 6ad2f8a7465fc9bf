-- All three reports stacked.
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
cmte_totals AS (
    SELECT cmte_id, file_yr, CAST(sum(transaction_amt) AS BIGINT) AS amt
    FROM contributions
    GROUP BY cmte_id, file_yr
),
linked AS (
    SELECT c.cand_id, c.cand_election_yr, c.file_yr AS cand_file_yr, l.cmte_id,
           l.file_yr AS link_file_yr, l.linkage_id, l.cmte_dsgn
    FROM current_cands c
    JOIN committee_links l ON c.cand_id = l.cand_id AND c.cand_election_yr = l.cand_election_yr
),
linked_money AS (
    SELECT k.cand_id, k.cand_election_yr, k.cand_file_yr, k.cmte_id, k.link_file_yr, k.linkage_id, t.amt
    FROM linked k JOIN cmte_totals t ON k.cmte_id = t.cmte_id AND k.link_file_yr = t.file_yr
),
cand_totals AS (
    SELECT cand_id, cand_election_yr, CAST(sum(amt) AS BIGINT) AS amt
    FROM linked_money
    GROUP BY cand_id, cand_election_yr
),
finances AS (
    SELECT c.*, t.amt
    FROM current_cands c
    JOIN cand_totals t ON c.cand_id = t.cand_id AND c.cand_election_yr = t.cand_election_yr
),
race_max AS (
    SELECT cand_office_st, cand_office_district, cand_election_yr, cand_office, max(amt) AS max_amt
    FROM finances
    WHERE cand_office_st IS NOT NULL AND cand_office_district IS NOT NULL
      AND cand_election_yr IS NOT NULL AND cand_office IS NOT NULL
    GROUP BY cand_office_st, cand_office_district, cand_election_yr, cand_office
),
top AS (
    SELECT f.*,
           CAST(CASE WHEN f.amt IS NOT NULL AND f.amt = r.max_amt THEN 1 ELSE 0 END AS INTEGER) AS is_max
    FROM finances f
    LEFT JOIN race_max r
      ON f.cand_office_st = r.cand_office_st AND f.cand_office_district = r.cand_office_district
     AND f.cand_election_yr = r.cand_election_yr AND f.cand_office = r.cand_office
),
house_gen AS (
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
match_h AS (
    SELECT c.cand_id, c.cand_election_yr, r.candidate, r.candidatevotes, r.totalvotes, r.district,
           r.year, r.special, r.office, r.stage, r.is_winner
    FROM current_cands c JOIN house_clean r
      ON c.party = r.party AND c.cand_election_yr = r.year AND c.cand_office_st = r.state_po AND c.cand_office = r.cand_office AND c.last_name = r.cand_last_name AND c.cand_district = TRY_CAST(NULLIF(regexp_extract(trim(r.district), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT)
    WHERE c.cand_office = 'H'
),
match_s AS (
    SELECT c.cand_id, c.cand_election_yr, r.candidate, r.candidatevotes, r.totalvotes,
           r.year, r.special, r.office, r.stage, r.is_winner
    FROM current_cands c JOIN senate_clean r ON c.party = r.party AND c.cand_election_yr = r.year AND c.cand_office_st = r.state_po AND c.cand_office = r.cand_office AND c.last_name = r.cand_last_name
    WHERE c.cand_office = 'S'
),
match_p AS (
    SELECT c.cand_id, c.cand_election_yr, r.candidate, r.votes, r.year, r.is_winner
    FROM current_cands c JOIN president_clean r
      ON c.cand_election_yr = r.year AND c.last_name = r.cand_last_name
    WHERE c.cand_office = 'P'
),
report_h AS (
    SELECT t.cand_id, m.candidate, t.first_name AS cand_first_name, t.last_name AS cand_last_name, t.full_name AS cand_full_name, t.party, t.cand_election_yr, t.cand_office_st, t.cand_office, t.cand_district, t.cand_ici, t.cand_status, t.cand_city, t.cand_zip, t.amt, m.candidatevotes, m.totalvotes, m.is_winner, t.is_max
    FROM top t LEFT JOIN match_h m ON t.cand_id = m.cand_id AND t.cand_election_yr = m.cand_election_yr
    WHERE t.cand_office = 'H'
),
report_s AS (
    SELECT t.cand_id, m.candidate, t.first_name AS cand_first_name, t.last_name AS cand_last_name, t.full_name AS cand_full_name, t.party, t.cand_election_yr, t.cand_office_st, t.cand_office, t.cand_district, t.cand_ici, t.cand_status, t.cand_city, t.cand_zip, t.amt, m.candidatevotes, m.totalvotes, m.is_winner, t.is_max
    FROM top t LEFT JOIN match_s m ON t.cand_id = m.cand_id AND t.cand_election_yr = m.cand_election_yr
    WHERE t.cand_office = 'S'
),
report_p AS (
    SELECT t.cand_id, m.candidate, t.first_name AS cand_first_name, t.last_name AS cand_last_name, t.full_name AS cand_full_name, t.party, t.cand_election_yr, t.cand_office_st, t.cand_office, t.cand_district, t.cand_ici, t.cand_status, t.cand_city, t.cand_zip, t.amt, m.votes, m.is_winner, t.is_max
    FROM top t LEFT JOIN match_p m ON t.cand_id = m.cand_id AND t.cand_election_yr = m.cand_election_yr
    WHERE t.cand_office = 'P'
),
combined AS (
    SELECT 'H' AS cand_office, cand_id, cand_election_yr, amt, TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS votes, is_winner, is_max FROM report_h
    UNION ALL
    SELECT 'S', cand_id, cand_election_yr, amt, TRY_CAST(NULLIF(regexp_extract(trim(candidatevotes), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT), is_winner, is_max FROM report_s
    UNION ALL
    SELECT 'P', cand_id, cand_election_yr, amt, votes, is_winner, is_max FROM report_p
)
SELECT * FROM combined
