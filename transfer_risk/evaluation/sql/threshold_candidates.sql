-- Every distinct score of `scores` as a threshold.
SELECT model_name,
       score AS threshold,
       sum(is_fraud) AS pos,
       sum(1 - is_fraud) AS neg,
       (sum(pos) OVER from_the_top)::BIGINT AS tp,
       (sum(neg) OVER from_the_top)::BIGINT AS fp,
       fp / nullif(sum(neg) OVER (PARTITION BY model_name), 0) AS fpr,
       tp / nullif(sum(pos) OVER (PARTITION BY model_name), 0) AS tpr,
       tp / (tp + fp) AS precision_at_threshold,
       coalesce(tpr, 1) AS recall_at_threshold
FROM scores
GROUP BY model_name, score
WINDOW from_the_top AS (PARTITION BY model_name ORDER BY score DESC)
