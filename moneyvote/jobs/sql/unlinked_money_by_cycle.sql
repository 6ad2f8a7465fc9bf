-- Per cycle, money that reaches no candidate.
SELECT c.file_yr,
       CAST(coalesce(sum(c.transaction_amt), 0) AS BIGINT) AS total_amt,
       CAST(coalesce(sum(CASE WHEN EXISTS (SELECT 1 FROM committee_links l WHERE l.cmte_id = c.cmte_id AND l.file_yr = c.file_yr)
                              THEN c.transaction_amt END), 0) AS BIGINT) AS linked_amt,
       CAST(coalesce(sum(CASE WHEN NOT EXISTS (SELECT 1 FROM committee_links l WHERE l.cmte_id = c.cmte_id AND l.file_yr = c.file_yr)
                              THEN c.transaction_amt END), 0) AS BIGINT) AS unlinked_amt
FROM contributions c
GROUP BY c.file_yr
