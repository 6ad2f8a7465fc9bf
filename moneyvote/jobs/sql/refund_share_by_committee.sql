-- Share of each committee's gross receipts returned as refunds.
WITH sums AS (
    SELECT cmte_id, file_yr,
           CAST(coalesce(sum(transaction_amt) FILTER (transaction_amt > 0), 0) AS BIGINT) AS gross_amt,
           CAST(coalesce(-sum(transaction_amt) FILTER (transaction_amt < 0), 0) AS BIGINT) AS refund_amt
    FROM contributions
    GROUP BY cmte_id, file_yr
)
SELECT *, CAST(refund_amt AS DOUBLE) / nullif(gross_amt, 0) AS refund_share FROM sums
