-- Clean candidates with their money.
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
)
SELECT cand_id, cand_name, cand_pty_affiliation, cand_election_yr, cand_office_st, cand_office, cand_office_district, cand_ici, cand_status, cand_pcc, cand_st1, cand_st2, cand_city, cand_st, cand_zip, file_yr, first_name, last_name, full_name, cand_district, party, amt FROM finances
