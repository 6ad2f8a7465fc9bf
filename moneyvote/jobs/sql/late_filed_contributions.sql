-- Contributions dated before the cycle of the file that carried them.
WITH dated AS (
    SELECT cmte_id, file_yr, transaction_amt,
           CASE WHEN regexp_full_match(trim(transaction_dt), '[0-9]{8}') THEN try_strptime(trim(transaction_dt), '%m%d%Y')
                WHEN regexp_full_match(trim(transaction_dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(transaction_dt), '%Y-%m-%d')
           END AS day
    FROM contributions
    WHERE regexp_full_match(file_yr, '[0-9]{4}')
)
SELECT cmte_id, file_yr, count(*) AS n_late, CAST(sum(transaction_amt) AS BIGINT) AS late_amt
FROM dated
WHERE year(day) < CAST(file_yr AS INTEGER) - 1
GROUP BY cmte_id, file_yr
