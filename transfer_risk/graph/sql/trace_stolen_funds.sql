WITH RECURSIVE moves AS (
    SELECT * FROM ${clean_transfers} WHERE event_time IS NOT NULL AND user_id <> recipient_id
), chains AS (
    SELECT transfer_id, 0 AS hops, transfer_id AS origin_transfer_id, recipient_id, micros FROM moves WHERE is_fraud = 1
    UNION
    SELECT m.transfer_id, hops + 1, origin_transfer_id, m.recipient_id, m.micros
    FROM chains c
    JOIN moves m ON m.user_id = c.recipient_id AND m.micros > c.micros AND m.micros <= c.micros + 86400000000
    WHERE hops < 5
)
SELECT transfer_id, hops, origin_transfer_id, recipient_id
FROM chains
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY hops, origin_transfer_id) = 1
