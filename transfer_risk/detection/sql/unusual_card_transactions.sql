WITH baselines AS (
    SELECT user_id, count(amount) AS baseline_rows, avg(amount) AS mean, stddev_samp(amount) AS deviation
    FROM ${clean_cards}
    WHERE in_warmup
    GROUP BY user_id
    HAVING count(amount) >= 5 AND count(DISTINCT amount) > 1
)
SELECT user_id, event_time, merchant_id, amount, baseline_rows, (amount - mean) / deviation AS z_score
FROM ${clean_cards}
JOIN baselines USING (user_id)
WHERE NOT in_warmup AND z_score > 3
