-- Money per committee, cycle and contributor state.
SELECT cmte_id, file_yr, state, CAST(sum(transaction_amt) AS BIGINT) AS amt
FROM contributions
GROUP BY cmte_id, file_yr, state
