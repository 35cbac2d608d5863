WITH versions AS (
    SELECT * FROM transfers UNION ALL BY NAME SELECT DISTINCT ON (correction_id) * FROM transfer_corrections
)
SELECT transfer_id, (row_number() OVER as_issued)::INT AS version_no, correction_id, corrected_at AS known_from,
       lead(corrected_at) OVER as_issued AS known_to, lead(transfer_id) OVER as_issued IS NULL AS is_latest,
       is_void IS TRUE AS is_void, user_id, event_time, recipient_id, amount, currency, is_fraud
FROM versions
WINDOW as_issued AS (PARTITION BY transfer_id ORDER BY corrected_at NULLS FIRST, correction_id NULLS FIRST)
