WITH candidates AS (
    SELECT model_name,
           score AS threshold,
           count(*) OVER from_the_top AS alert_count,
           (sum(is_fraud) OVER from_the_top)::BIGINT AS fraud_caught,
           coalesce(sum(amount) FILTER (is_fraud = 1) OVER from_the_top, 0) AS amount_caught,
           amount_caught - 500 * alert_count AS net_saving
    FROM ${usable_scores}
    LEFT JOIN (SELECT transfer_id, amount FROM ${clean_transfers}) USING (transfer_id)
    WINDOW from_the_top AS (PARTITION BY model_name ORDER BY score DESC)
    UNION ALL
    SELECT DISTINCT model_name, 'inf'::DOUBLE, 0, 0, 0, 0 FROM ${usable_scores}
)
SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY net_saving DESC, threshold) = 1
