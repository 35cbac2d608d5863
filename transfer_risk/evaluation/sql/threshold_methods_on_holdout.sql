WITH scores AS (
    SELECT * FROM ${usable_scores} WHERE split = 'val'
), counts AS (
    SELECT model_name, method, split, threshold,
           count(score) AS row_count,
           count(*) FILTER (score >= threshold) AS flagged,
           count(*) FILTER (is_fraud = 1) AS fraud,
           count(*) FILTER (score >= threshold AND is_fraud = 1) AS caught
    FROM (SELECT *, unnest(['val', 'test']) AS split FROM ${threshold_choices})
    LEFT JOIN ${usable_scores} USING (model_name, split)
    GROUP BY ALL
)
SELECT model_name, method, split, threshold, row_count,
       caught / greatest(flagged, 1) AS precision_at_threshold,
       caught / greatest(fraud, 1) AS recall_at_threshold,
       2 * caught / greatest(flagged + fraud, 1) AS f1_at_threshold,
       flagged / greatest(row_count, 1) AS positive_rate_at_threshold
FROM counts
