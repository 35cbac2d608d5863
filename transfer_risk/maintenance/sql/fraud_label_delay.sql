WITH delays AS (
    SELECT floor((epoch_us(min(corrected_at)) - epoch_us(found.event_time)) / 86400e6)::BIGINT AS days,
           IF(days < 0, 0, days) AS delay_days
    FROM ${corrected_transfers} found
    JOIN transfer_corrections report USING (transfer_id)
    WHERE found.is_fraud = 1 AND report.is_fraud = 1 AND is_void IS NOT TRUE
      AND transfer_id NOT IN (SELECT transfer_id FROM transfers WHERE is_fraud = 1)
    GROUP BY transfer_id, found.event_time
)
SELECT delay_days,
       count(*) AS transfer_count,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM delays
WHERE delay_days IS NOT NULL
GROUP BY delay_days
