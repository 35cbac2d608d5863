SELECT ['type_week', 'type', NULL, 'all'][grouping(merchant_type, week_start) + 1] AS grain,
       merchant_type,
       week_start,
       count(*) AS txn_count,
       coalesce(sum(amount), 0) AS amount_sum,
       median(amount) AS median_amount,
       count(DISTINCT user_id) AS user_count,
       avg(transaction_successful::INTEGER) AS success_rate
FROM (SELECT *, date_trunc('week', local_time)::DATE AS week_start FROM ${clean_cards})
WHERE merchant_type IS NOT NULL AND event_time IS NOT NULL
GROUP BY ROLLUP (merchant_type, week_start)
