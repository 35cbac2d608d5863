WITH ordered_log AS (
    SELECT *, row_number() OVER (ORDER BY event_time, user_id NULLS LAST, recipient_id NULLS LAST, transfer_id) AS place
    FROM ${clean_transfers}
    WHERE event_time IS NOT NULL
)
SELECT * FROM ${history_in_order}
