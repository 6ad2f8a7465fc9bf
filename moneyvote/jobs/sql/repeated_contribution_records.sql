-- Contribution records present more than once.
SELECT sub_id, any_value(cmte_id) AS cmte_id, any_value(file_yr) AS file_yr,
       any_value(transaction_amt) AS transaction_amt, count(*) AS n_rows,
       CAST(any_value(transaction_amt) AS BIGINT) * (count(*) - 1) AS extra_amt
FROM contributions
GROUP BY sub_id
HAVING count(*) > 1
