-- Transfers with finite amounts only, their time in microseconds and on the local clock, and their split.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
       epoch_us(event_time) AS micros,
       make_timestamp(epoch_us(event_time)) + INTERVAL 3 HOUR AS local_time,
       CASE WHEN event_time < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' THEN 'warmup'
            WHEN event_time < TIMESTAMPTZ '2021-03-01 00:00:00+03:00' THEN 'train'
            WHEN event_time < TIMESTAMPTZ '2021-03-16 00:00:00+03:00' THEN 'val'
            WHEN event_time IS NOT NULL THEN 'test'
            ELSE 'unknown' END AS split
FROM transfers
