SELECT model_name,
       threshold,
       count(*) FILTER (score >= threshold AND is_fraud = 1) AS tp,
       count(*) FILTER (score >= threshold AND is_fraud = 0) AS fp,
       count(*) FILTER (score < threshold AND is_fraud = 1) AS fn,
       count(*) FILTER (score < threshold AND is_fraud = 0) AS tn,
       tp / greatest(tp + fp, 1) AS precision_at_threshold,
       tp / greatest(tp + fn, 1) AS recall_at_threshold,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_at_threshold,
       (tp + fp) / count(*) AS positive_rate_at_threshold
FROM (SELECT *, unnest([0.5, 0.9, 0.99])::DOUBLE AS threshold FROM ${usable_scores})
GROUP BY model_name, threshold
