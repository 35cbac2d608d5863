WITH ranked AS (
    SELECT *,
           avg(is_fraud) OVER (PARTITION BY model_name, event_date ORDER BY score DESC) AS fraud_share_from_here_up,
           sum(1 - is_fraud) OVER (PARTITION BY model_name, event_date ORDER BY score)
               - sum(1 - is_fraud) OVER (PARTITION BY model_name, event_date, score) / 2 AS legitimate_rows_beaten
    FROM ${usable_scores}
    WHERE event_time IS NOT NULL
)
SELECT model_name,
       event_date,
       count(*) AS row_count,
       sum(is_fraud)::BIGINT AS fraud_count,
       count(*) FILTER (score >= 0.5) AS flagged_count,
       count(*) FILTER (score >= 0.5 AND is_fraud = 1) AS flagged_fraud,
       avg(legitimate_rows_beaten) FILTER (is_fraud = 1) / nullif(sum(1 - is_fraud), 0) AS roc_auc,
       coalesce(avg(fraud_share_from_here_up) FILTER (is_fraud = 1), 0) AS average_precision
FROM ranked
GROUP BY model_name, event_date
