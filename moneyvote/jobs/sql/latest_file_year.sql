-- Newest filing cycle per candidate and election.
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
)
SELECT cand_id, cand_election_yr, max(file_yr) AS file_yr
FROM unambiguous
GROUP BY cand_id, cand_election_yr
