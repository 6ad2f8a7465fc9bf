-- Net money per committee and filing cycle.
SELECT cmte_id, file_yr, CAST(sum(transaction_amt) AS BIGINT) AS amt
FROM contributions
GROUP BY cmte_id, file_yr
