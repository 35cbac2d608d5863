SELECT count(*) AS p2p_rows,
       (SELECT count(*) FROM card_txns) AS trans_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate,
       count(DISTINCT user_id) AS unique_senders,
       count(DISTINCT recipient_id) AS unique_recipients,
       avg(amount) AS mean_amount,
       median(amount) AS median_amount,
       avg(amount) FILTER (is_fraud = 1) AS fraud_mean_amount,
       avg(amount) FILTER (is_fraud = 0) AS nonfraud_mean_amount
FROM ${clean_transfers}
