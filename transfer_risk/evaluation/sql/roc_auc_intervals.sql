WITH scores AS ${usable_scores},
placements AS (
    SELECT a.model_name, a.is_fraud, avg((1 + sign(a.score - b.score) * (a.is_fraud - b.is_fraud)) / 2) AS placement
    FROM scores a
    LEFT JOIN scores b ON a.model_name = b.model_name AND a.is_fraud = 1 - b.is_fraud
    GROUP BY a.model_name, a.transfer_id, a.is_fraud
)
SELECT model_name,
       count(*) AS row_count,
       sum(is_fraud)::BIGINT AS fraud_count,
       avg(placement) FILTER (is_fraud = 1) AS roc_auc,
       sqrt(var_samp(placement) FILTER (is_fraud = 1) / fraud_count
            + var_samp(placement) FILTER (is_fraud = 0) / (row_count - fraud_count)) AS standard_error,
       IF(standard_error IS NULL, NULL, greatest(0, roc_auc - 1.959963984540054 * standard_error)) AS lower_bound,
       IF(standard_error IS NULL, NULL, least(1, roc_auc + 1.959963984540054 * standard_error)) AS upper_bound
FROM placements
GROUP BY model_name
