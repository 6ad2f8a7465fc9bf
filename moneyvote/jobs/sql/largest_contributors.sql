-- The ten largest contributors of each committee and filing cycle, ties included.
WITH given AS (
    SELECT cmte_id, file_yr, upper(trim(name)) AS name, substr(zip_code, 1, 5) AS zip5,
           CAST(sum(transaction_amt) AS BIGINT) AS amt
    FROM contributions
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY cmte_id, file_yr ORDER BY amt DESC NULLS LAST) AS money_rank
FROM given
QUALIFY money_rank <= 10 AND amt > 0
