WITH moves AS (
    SELECT * FROM ${clean_transfers} WHERE event_time IS NOT NULL AND user_id <> recipient_id AND amount > 0
), latest AS (
    SELECT sent.transfer_id AS out_transfer_id,
           received.transfer_id AS in_transfer_id,
           sent.user_id AS account_id,
           (sent.micros - received.micros) / 1e6 AS gap_seconds,
           sent.amount / received.amount AS amount_ratio
    FROM moves sent
    JOIN moves received ON received.recipient_id = sent.user_id AND received.micros < sent.micros
    QUALIFY row_number() OVER (PARTITION BY out_transfer_id ORDER BY received.micros DESC, in_transfer_id DESC) = 1
)
SELECT * FROM latest WHERE gap_seconds <= 3600 AND amount_ratio BETWEEN 0.8 AND 1
