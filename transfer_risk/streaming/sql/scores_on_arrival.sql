WITH ordered_log AS (SELECT *, transfer_id AS place FROM ${clean_transfers} WHERE event_time IS NOT NULL),
history AS ${history_in_order},
features AS ${features_from_history}
SELECT transfer_id, sender_prev_count, recipient_prev_count, log_odds, score, flagged
FROM features
JOIN ${model_scores} USING (transfer_id)
