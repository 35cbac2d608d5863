WITH moves AS (SELECT * FROM ${clean_transfers} WHERE user_id <> recipient_id)
SELECT a.transfer_id AS first_transfer_id,
       b.transfer_id AS second_transfer_id,
       c.transfer_id AS third_transfer_id,
       a.user_id AS account_id,
       (c.micros - a.micros) / 1e6 AS elapsed_seconds
FROM moves a
JOIN moves b ON b.user_id = a.recipient_id AND b.micros > a.micros AND b.micros < a.micros + 86400000000
JOIN moves c ON c.user_id = b.recipient_id AND c.recipient_id = a.user_id AND c.micros > b.micros
WHERE c.micros <= a.micros + 86400000000
