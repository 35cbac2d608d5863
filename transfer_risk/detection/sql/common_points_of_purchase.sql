WITH fraud AS (
    SELECT * FROM transfers WHERE is_fraud = 1 AND user_id IS NOT NULL AND event_time IS NOT NULL
), victims AS (
    SELECT user_id, epoch_us(min(event_time)) AS defrauded
    FROM fraud
    WHERE user_id NOT IN (SELECT recipient_id FROM fraud WHERE recipient_id IS NOT NULL)
    GROUP BY user_id
), visits AS (
    SELECT *, epoch_us(event_time) >= defrauded - 1209600000000 AND epoch_us(event_time) < defrauded AS exposed
    FROM card_txns LEFT JOIN victims USING (user_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND merchant_id IS NOT NULL
), merchants AS (
    SELECT merchant_id,
           count(DISTINCT user_id) AS customer_count,
           count(DISTINCT user_id) FILTER (exposed) AS victim_count,
           min(event_time) FILTER (exposed) AS first_exposure,
           max(event_time) FILTER (exposed) AS last_exposure
    FROM visits
    GROUP BY merchant_id
)
SELECT *, victim_count / customer_count / (sum(victim_count) OVER () / sum(customer_count) OVER ()) AS lift
FROM merchants
QUALIFY victim_count > 0
