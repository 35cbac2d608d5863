WITH winners AS (
    SELECT * FROM transfer_corrections
    QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
)
SELECT *, NULL::BIGINT AS correction_id FROM transfers ANTI JOIN winners USING (transfer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (corrected_at, is_void) FROM winners WHERE is_void IS NOT TRUE
