SELECT split,
       count(transfer_id) AS row_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate
FROM (VALUES ('train'), ('val'), ('test')) splits (split)
LEFT JOIN ${clean_transfers} USING (split)
GROUP BY split
