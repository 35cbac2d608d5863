WITH scores AS ${usable_scores}
SELECT * EXCLUDE (distance), 0.7::DOUBLE AS min_recall_constraint
FROM ${threshold_choices}
WHERE method = 'max_precision_at_recall'
