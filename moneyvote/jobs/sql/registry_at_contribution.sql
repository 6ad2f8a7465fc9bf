-- Each linked contribution beside the registry entry its candidate had when it was given.
WITH given AS (
    SELECT DISTINCT sub_id, cmte_id, file_yr, transaction_amt,
           CAST(CASE WHEN regexp_full_match(trim(transaction_dt), '[0-9]{8}') THEN try_strptime(trim(transaction_dt), '%m%d%Y')
                     WHEN regexp_full_match(trim(transaction_dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(transaction_dt), '%Y-%m-%d')
                END AS DATE) AS given_on
    FROM contributions
),
linked AS (
    SELECT DISTINCT g.sub_id, l.cand_id, l.cand_election_yr, g.given_on, g.transaction_amt,
           CAST(year(g.given_on) + year(g.given_on) % 2 AS VARCHAR) AS cycle
    FROM given g JOIN committee_links l ON g.cmte_id = l.cmte_id AND g.file_yr = l.file_yr
),
dated AS (
    SELECT k.*, (SELECT max(c.file_yr) FROM candidates c
                 WHERE c.cand_id = k.cand_id AND c.cand_election_yr = k.cand_election_yr AND c.file_yr <= k.cycle) AS registry_yr
    FROM linked k
)
SELECT DISTINCT d.sub_id, d.cand_id, d.cand_election_yr, d.given_on, d.transaction_amt, d.registry_yr,
       c.cand_name, c.cand_pty_affiliation, c.cand_status, c.cand_city
FROM dated d
LEFT JOIN candidates c ON c.cand_id = d.cand_id AND c.cand_election_yr = d.cand_election_yr AND c.file_yr = d.registry_yr
