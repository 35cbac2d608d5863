WITH features AS ${feature_table}
SELECT transfer_id,
       (row_number() OVER (PARTITION BY transfer_id ORDER BY contribution DESC, feature))::INTEGER AS reason_no,
       feature, feature_value, contribution
FROM ${model_contributions}
JOIN ${model_scores} USING (transfer_id)
WHERE flagged = 1
QUALIFY reason_no <= 3
