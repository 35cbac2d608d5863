-- The threshold that each of the three methods takes from `scores`.
WITH candidates AS ${threshold_candidates},
best AS (
    SELECT *, 'distance_to_line' AS method, abs(recall_at_threshold + precision_at_threshold - 1) / sqrt(2) AS distance
    FROM candidates
    QUALIFY distance >= max(distance) OVER (PARTITION BY model_name) - 1e-12
    UNION ALL
    SELECT *, 'distance_to_ideal', sqrt((1 - recall_at_threshold) ** 2 + (1 - precision_at_threshold) ** 2) AS distance
    FROM candidates
    QUALIFY distance <= min(distance) OVER (PARTITION BY model_name) + 1e-12
    UNION ALL
    SELECT *, 'max_precision_at_recall', NULL
    FROM candidates
    WHERE recall_at_threshold >= 0.7
    QUALIFY precision_at_threshold = max(precision_at_threshold) OVER (PARTITION BY model_name)
)
SELECT model_name, method, threshold, precision_at_threshold, recall_at_threshold, distance
FROM best
QUALIFY threshold = min(threshold) OVER (PARTITION BY model_name, method)
