SELECT hour(local_time)::INTEGER AS event_hour,
       count(*) AS row_count, sum(is_fraud)::BIGINT AS fraud_count, avg(is_fraud) AS fraud_rate
FROM ${clean_transfers}
WHERE event_time IS NOT NULL AND is_fraud IN (0, 1)
GROUP BY ALL
