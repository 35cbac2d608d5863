SELECT transfer_id,
       (row_number() OVER (ORDER BY amount_to_sender_mean_ratio DESC, transfer_id))::INTEGER AS rank_no,
       user_id, amount, sender_prev_count, sender_prev_amount_mean, amount_to_sender_mean_ratio
FROM (SELECT *, amount / sender_prev_amount_mean AS amount_to_sender_mean_ratio FROM ${transfers_with_history})
WHERE split <> 'warmup' AND sender_prev_amount_mean <> 0
QUALIFY rank_no <= 100
