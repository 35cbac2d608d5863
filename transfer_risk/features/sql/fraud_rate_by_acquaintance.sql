WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, recipient_id ORDER BY event_time, transfer_id) - 1 AS earlier
    FROM transfers
    WHERE user_id IS NOT NULL AND recipient_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT least(earlier, 5)::INTEGER AS earlier_transfers,
       count(*) AS row_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate
FROM numbered
GROUP BY ALL
