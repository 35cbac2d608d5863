WITH features AS ${feature_table}
SELECT * FROM ${model_scores}
