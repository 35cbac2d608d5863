-- What each usable row of the saved model adds to the log-odds of each transfer of `features`.
SELECT transfer_id, feature, coalesce(value, 0) AS feature_value,
       coefficient * (feature_value - feature_mean) / IF(feature_scale = 0, 1, feature_scale) AS contribution
FROM ${feature_values}
JOIN saved_model USING (feature)
WHERE isfinite(coefficient) AND isfinite(feature_mean) AND isfinite(feature_scale)
