-- Share of each House and Senate candidate's money given in the state of the race.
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
credited AS (
    SELECT c.cand_id, c.cand_election_yr, c.cand_office_st, t.state, t.transaction_amt AS amt
    FROM current_cands c
    JOIN committee_links l ON c.cand_id = l.cand_id AND c.cand_election_yr = l.cand_election_yr
    JOIN contributions t ON l.cmte_id = t.cmte_id AND l.file_yr = t.file_yr
    WHERE c.cand_office IN ('H', 'S')
),
sums AS (
    SELECT cand_id, cand_election_yr,
           CAST(coalesce(sum(amt) FILTER (state = cand_office_st), 0) AS BIGINT) AS home_amt,
           CAST(coalesce(sum(amt) FILTER (state IS NOT NULL AND state IS DISTINCT FROM cand_office_st), 0) AS BIGINT) AS other_amt,
           CAST(coalesce(sum(amt) FILTER (state IS NULL), 0) AS BIGINT) AS unknown_amt
    FROM credited
    GROUP BY cand_id, cand_election_yr
)
SELECT *, CAST(home_amt AS DOUBLE) / nullif(home_amt + other_amt, 0) AS home_share FROM sums
