-- Card rows with finite amounts only, their time in microseconds and on the local clock, and their period.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
       epoch_us(event_time) AS micros,
       make_timestamp(epoch_us(event_time)) + INTERVAL 3 HOUR AS local_time,
       event_time < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' AS in_warmup
FROM card_txns
