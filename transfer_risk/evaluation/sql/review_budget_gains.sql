WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY model_name ORDER BY score DESC, transfer_id) AS place,
           count(*) OVER (PARTITION BY model_name) AS all_rows,
           sum(is_fraud) OVER (PARTITION BY model_name) AS all_fraud
    FROM ${usable_scores}
)
SELECT model_name,
       budget_per_mille,
       count(*) AS reviewed_rows,
       min(score) AS lowest_score,
       sum(is_fraud)::BIGINT AS fraud_caught,
       fraud_caught / nullif(all_fraud, 0) AS fraud_recall,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS amount_caught
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS budget_per_mille FROM ranked)
LEFT JOIN (SELECT transfer_id, amount FROM ${clean_transfers}) USING (transfer_id)
WHERE place <= ceil(all_rows * budget_per_mille / 1000)
GROUP BY model_name, budget_per_mille, all_fraud
