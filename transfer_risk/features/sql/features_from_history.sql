-- The feature table for the rows of `history`.
SELECT transfer_id, history.user_id, event_time, recipient_id, currency, is_fraud, split, amount,
       hour(local_time)::INTEGER AS event_hour,
       (isodow(local_time) - 1)::INTEGER AS event_dayofweek,
       day(local_time)::INTEGER AS event_day,
       (isodow(local_time) > 5)::INTEGER AS is_weekend,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log1p,
       COLUMNS('_prev'),
       s.trans_count AS sender_trans_trans_count,
       s.trans_amount_mean AS sender_trans_trans_amount_mean,
       s.trans_amount_sum AS sender_trans_trans_amount_sum,
       s.trans_unique_merchants AS sender_trans_trans_unique_merchants,
       s.trans_unique_merchant_types AS sender_trans_trans_unique_merchant_types,
       s.trans_success_rate AS sender_trans_trans_success_rate,
       r.trans_count AS recipient_trans_trans_count,
       r.trans_amount_mean AS recipient_trans_trans_amount_mean,
       r.trans_amount_sum AS recipient_trans_trans_amount_sum,
       r.trans_unique_merchants AS recipient_trans_trans_unique_merchants,
       r.trans_unique_merchant_types AS recipient_trans_trans_unique_merchant_types,
       r.trans_success_rate AS recipient_trans_trans_success_rate,
       amount / nullif(sender_prev_amount_mean, 0) AS amount_to_sender_mean_ratio,
       amount / nullif(recipient_prev_amount_mean, 0) AS amount_to_recipient_mean_ratio
FROM history
LEFT JOIN ${user_card_profile} s ON s.user_id = history.user_id
LEFT JOIN ${user_card_profile} r ON r.user_id = history.recipient_id
WHERE split <> 'warmup'
