WITH log AS (
    SELECT * FROM ${clean_transfers} WHERE event_time IS NOT NULL
), sent AS (
    SELECT t.transfer_id,
           count(e.transfer_id) FILTER (e.micros >= t.micros - 3600000000) AS sender_count_1h,
           count(e.transfer_id) AS sender_count_24h,
           coalesce(sum(e.amount), 0) AS sender_amount_24h
    FROM log t
    LEFT JOIN log e ON e.user_id = t.user_id AND e.micros >= t.micros - 86400000000 AND e.micros < t.micros
    WHERE t.user_id IS NOT NULL
    GROUP BY t.transfer_id
), received AS (
    SELECT t.transfer_id,
           count(e.transfer_id) AS recipient_count_24h,
           coalesce(sum(e.amount), 0) AS recipient_amount_24h,
           count(DISTINCT e.user_id) AS recipient_senders_24h
    FROM log t
    LEFT JOIN log e ON e.recipient_id = t.recipient_id AND e.micros >= t.micros - 86400000000 AND e.micros < t.micros
    WHERE t.recipient_id IS NOT NULL
    GROUP BY t.transfer_id
)
SELECT *
FROM (SELECT transfer_id FROM log)
LEFT JOIN sent USING (transfer_id)
LEFT JOIN received USING (transfer_id)
