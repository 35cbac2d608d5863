SELECT *,
       (make_timestamp(epoch_us(event_time)) + INTERVAL 3 HOUR)::DATE AS event_date,
       CASE WHEN event_date >= DATE '2021-03-16' THEN 'test'
            WHEN event_date >= DATE '2021-03-01' THEN 'val' END AS split
FROM transfer_scores
WHERE isfinite(score) AND is_fraud IN (0, 1)
