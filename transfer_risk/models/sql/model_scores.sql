-- The saved model's score for each transfer of `features`.
WITH intercept AS (
    SELECT coalesce(sum(coefficient), 0) AS constant
    FROM saved_model
    WHERE feature = 'intercept' AND isfinite(coefficient) AND isfinite(feature_mean) AND isfinite(feature_scale)
), summed AS (
    SELECT transfer_id, coalesce(sum(contribution), 0) + (SELECT constant FROM intercept) AS log_odds
    FROM features
    LEFT JOIN ${model_contributions} USING (transfer_id)
    GROUP BY transfer_id
)
SELECT *, 1 / (1 + exp(-least(700, greatest(-700, log_odds)))) AS score, (score >= 0.5)::INTEGER AS flagged
FROM summed
