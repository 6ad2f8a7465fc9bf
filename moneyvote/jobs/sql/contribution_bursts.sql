-- Runs of contributions by one employer's people to one committee, at most seven days apart.
WITH given AS (
    SELECT DISTINCT sub_id, cmte_id, upper(trim(employer)) AS employer, upper(trim(name)) AS name,
           substr(zip_code, 1, 5) AS zip5, transaction_amt,
           CAST(CASE WHEN regexp_full_match(trim(transaction_dt), '[0-9]{8}') THEN try_strptime(trim(transaction_dt), '%m%d%Y')
                     WHEN regexp_full_match(trim(transaction_dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(transaction_dt), '%Y-%m-%d')
                END AS DATE) AS day
    FROM contributions
    WHERE transaction_amt > 0 AND name IS NOT NULL
),
employed AS (
    SELECT *, day - lag(day) OVER (PARTITION BY cmte_id, employer ORDER BY day) > 7 AS apart
    FROM given
    WHERE day IS NOT NULL AND employer <> '' AND employer NOT IN (
        'RETIRED', 'SELF', 'SELF-EMPLOYED', 'SELF EMPLOYED', 'NOT EMPLOYED', 'NONE', 'N/A', 'INFORMATION REQUESTED', 'HOMEMAKER')
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY cmte_id, employer ORDER BY day) AS burst
    FROM employed
)
SELECT cmte_id, employer, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT name || '|' || coalesce(zip5, 'none')) AS n_contributors, count(*) AS n_contributions,
       CAST(sum(transaction_amt) AS BIGINT) AS amt
FROM numbered
GROUP BY cmte_id, employer, burst
HAVING n_contributors > 1
