-- Races whose top fundraiser changes without memo entries and copied records.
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
linked AS (
    SELECT c.cand_id, c.cand_election_yr, c.file_yr AS cand_file_yr, l.cmte_id,
           l.file_yr AS link_file_yr, l.linkage_id, l.cmte_dsgn
    FROM current_cands c
    JOIN committee_links l ON c.cand_id = l.cand_id AND c.cand_election_yr = l.cand_election_yr
),
recounted AS (
    SELECT sub_id, any_value(cmte_id) AS cmte_id, any_value(file_yr) AS file_yr, any_value(transaction_amt) AS transaction_amt
    FROM contributions
    WHERE memo_cd IS DISTINCT FROM 'X'
    GROUP BY sub_id
),
filed_amounts AS (
    SELECT k.cand_id, k.cand_election_yr, CAST(sum(t.transaction_amt) AS BIGINT) AS amt
    FROM linked k JOIN contributions t ON k.cmte_id = t.cmte_id AND k.link_file_yr = t.file_yr
    GROUP BY k.cand_id, k.cand_election_yr
),
filed_races AS (
    SELECT DISTINCT c.cand_office, c.cand_office_st, c.cand_office_district, c.cand_election_yr, c.cand_id, a.amt
    FROM current_cands c JOIN filed_amounts a ON c.cand_id = a.cand_id AND c.cand_election_yr = a.cand_election_yr
    WHERE c.cand_office_st IS NOT NULL AND c.cand_office_district IS NOT NULL
),
filed_top AS (
    SELECT * FROM filed_races r
    WHERE amt = (SELECT max(amt) FROM filed_races m
                 WHERE m.cand_office = r.cand_office AND m.cand_office_st = r.cand_office_st
                   AND m.cand_office_district = r.cand_office_district AND m.cand_election_yr = r.cand_election_yr)
),
recount_amounts AS (
    SELECT k.cand_id, k.cand_election_yr, CAST(sum(t.transaction_amt) AS BIGINT) AS amt
    FROM linked k JOIN recounted t ON k.cmte_id = t.cmte_id AND k.link_file_yr = t.file_yr
    GROUP BY k.cand_id, k.cand_election_yr
),
recount_races AS (
    SELECT DISTINCT c.cand_office, c.cand_office_st, c.cand_office_district, c.cand_election_yr, c.cand_id, a.amt
    FROM current_cands c JOIN recount_amounts a ON c.cand_id = a.cand_id AND c.cand_election_yr = a.cand_election_yr
    WHERE c.cand_office_st IS NOT NULL AND c.cand_office_district IS NOT NULL
),
recount_top AS (
    SELECT * FROM recount_races r
    WHERE amt = (SELECT max(amt) FROM recount_races m
                 WHERE m.cand_office = r.cand_office AND m.cand_office_st = r.cand_office_st
                   AND m.cand_office_district = r.cand_office_district AND m.cand_election_yr = r.cand_election_yr)
),
differing AS (
    SELECT cand_office, cand_office_st, cand_office_district, cand_election_yr FROM ((SELECT cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id FROM filed_top EXCEPT SELECT cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id FROM recount_top)
                     UNION ALL
                     (SELECT cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id FROM recount_top EXCEPT SELECT cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id FROM filed_top))
),
listed AS (
    SELECT cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id FROM filed_top UNION SELECT cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id FROM recount_top
)
SELECT l.*, f.amt AS amt_filed, r.amt AS amt_recount,
       CAST((l.cand_office, l.cand_office_st, l.cand_office_district, l.cand_election_yr, l.cand_id) IN (SELECT (cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id) FROM filed_top) AS INTEGER) AS is_max_filed,
       CAST((l.cand_office, l.cand_office_st, l.cand_office_district, l.cand_election_yr, l.cand_id) IN (SELECT (cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id) FROM recount_top) AS INTEGER) AS is_max_recount
FROM listed l
SEMI JOIN differing USING (cand_office, cand_office_st, cand_office_district, cand_election_yr)
LEFT JOIN filed_races f USING (cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id)
LEFT JOIN recount_races r USING (cand_office, cand_office_st, cand_office_district, cand_election_yr, cand_id)
