WITH scores AS ${usable_scores}, points AS ${threshold_candidates}
SELECT model_name, threshold, tp, fp, fpr, tpr
FROM points
WINDOW from_the_top AS (PARTITION BY model_name ORDER BY threshold DESC)
QUALIFY row_number() OVER from_the_top = 1 OR lead([pos, neg]) OVER from_the_top IS DISTINCT FROM [pos, neg]
UNION ALL
SELECT model_name, NULL, 0, 0, 0 * max(fpr), 0 * max(tpr) FROM points GROUP BY model_name
