SELECT is_fraud, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM transfers
WHERE is_fraud IN (0, 1)
GROUP BY is_fraud
