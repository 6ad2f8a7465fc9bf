-- Committees linked to several candidates in one cycle.
SELECT l.cmte_id, l.file_yr, l.n_candidates, l.cand_ids, t.amt
FROM (
    SELECT cmte_id, file_yr, count(DISTINCT cand_id) AS n_candidates, list_sort(list(DISTINCT cand_id)) AS cand_ids
    FROM committee_links
    GROUP BY cmte_id, file_yr
    HAVING count(DISTINCT cand_id) >= 2
) l
LEFT JOIN (
    SELECT cmte_id, file_yr, CAST(sum(transaction_amt) AS BIGINT) AS amt
    FROM contributions GROUP BY cmte_id, file_yr
) t ON l.cmte_id = t.cmte_id AND l.file_yr = t.file_yr
