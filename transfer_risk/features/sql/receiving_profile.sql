SELECT recipient_id, count(*) AS transfer_count, avg(amount) AS amount_mean, stddev_samp(amount) AS amount_std,
       min(amount) AS amount_min, max(amount) AS amount_max, coalesce(sum(amount), 0) AS amount_sum,
       count(DISTINCT user_id) AS unique_senders
FROM ${clean_transfers}
WHERE split = 'warmup' AND recipient_id IS NOT NULL
GROUP BY recipient_id
