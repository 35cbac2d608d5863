SELECT user_id, count(*) AS transfer_count, avg(amount) AS amount_mean, stddev_samp(amount) AS amount_std,
       min(amount) AS amount_min, max(amount) AS amount_max, coalesce(sum(amount), 0) AS amount_sum,
       count(DISTINCT recipient_id) AS unique_recipients
FROM ${clean_transfers}
WHERE split = 'warmup' AND user_id IS NOT NULL
GROUP BY user_id
