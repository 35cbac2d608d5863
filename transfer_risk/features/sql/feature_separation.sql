WITH features AS (
    SELECT * FROM ${feature_table} WHERE split = 'train' AND is_fraud IN (0, 1)
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS midrank
    FROM (SELECT *, round(coalesce(value, 0), 6) AS x FROM ${feature_values})
)
SELECT feature,
       count(*) - count(value) AS null_count,
       avg(coalesce(value, 0)) FILTER (is_fraud = 1) AS fraud_mean,
       avg(coalesce(value, 0)) FILTER (is_fraud = 0) AS legit_mean,
       (avg(midrank) FILTER (is_fraud = 1) - (sum(is_fraud) + 1) / 2) / nullif(sum(1 - is_fraud), 0) AS roc_auc
FROM ranked
GROUP BY feature
