WITH scores AS ${usable_scores}
SELECT model_name, threshold, tp, fp, precision_at_threshold, recall_at_threshold FROM ${threshold_candidates}
UNION ALL
SELECT DISTINCT model_name, NULL::DOUBLE, 0, 0, 1, 0 FROM scores
