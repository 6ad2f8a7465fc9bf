-- Registry party code decoded for matching.
SELECT cand_id, file_yr, cand_pty_affiliation,
       CASE WHEN cand_pty_affiliation = 'DEM' THEN 'DEMOCRAT'
            WHEN cand_pty_affiliation = 'REP' THEN 'REPUBLICAN' ELSE 'NA' END AS party
FROM candidates
