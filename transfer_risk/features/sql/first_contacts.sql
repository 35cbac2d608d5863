SELECT user_id, recipient_id, transfer_id AS first_transfer_id, event_time AS first_time, is_fraud AS first_is_fraud,
       count(*) OVER (PARTITION BY user_id, recipient_id) AS transfer_count
FROM transfers
WHERE user_id IS NOT NULL AND recipient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, recipient_id ORDER BY event_time NULLS LAST, transfer_id) = 1
