-- Both parties' history for the rows of `ordered_log`, in the order of its `place` column.
SELECT *,
       IF(user_id IS NULL, NULL, count(*) OVER sent) AS sender_prev_count,
       IF(user_id IS NULL OR amount IS NULL, NULL, coalesce(sum(amount) OVER sent, 0)) AS sender_prev_amount_sum,
       sender_prev_amount_sum / nullif(sender_prev_count, 0) AS sender_prev_amount_mean,
       IF(recipient_id IS NULL, NULL, count(*) OVER received) AS recipient_prev_count,
       IF(recipient_id IS NULL OR amount IS NULL, NULL, coalesce(sum(amount) OVER received, 0))
           AS recipient_prev_amount_sum,
       recipient_prev_amount_sum / nullif(recipient_prev_count, 0) AS recipient_prev_amount_mean,
       IF(user_id IS NULL, NULL, (micros - max(micros) OVER sent) / 3.6e9) AS sender_hours_since_prev,
       IF(recipient_id IS NULL, NULL, (micros - max(micros) OVER received) / 3.6e9) AS recipient_hours_since_prev,
       IF(user_id IS NULL, NULL, count(DISTINCT recipient_id) OVER sent) AS sender_prev_unique_recipients,
       IF(recipient_id IS NULL, NULL, count(DISTINCT user_id) OVER received) AS recipient_prev_unique_senders
FROM ordered_log
WINDOW sent AS (PARTITION BY user_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       received AS (PARTITION BY recipient_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
