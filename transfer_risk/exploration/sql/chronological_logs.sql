SELECT transfer_id,
       row_number() OVER (
           ORDER BY event_time NULLS LAST, user_id NULLS LAST, recipient_id NULLS LAST, transfer_id
       ) - 1 AS log_position,
       event_time, user_id, recipient_id, split
FROM ${clean_transfers}
