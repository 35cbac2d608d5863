WITH features AS (SELECT * FROM ${feature_table} WHERE split = 'train'),
filled AS (SELECT transfer_id, feature, coalesce(value, 0) AS x FROM ${feature_values})
SELECT a.feature AS feature_a,
       b.feature AS feature_b,
       count(*) AS row_count,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM filled a
JOIN filled b ON a.transfer_id = b.transfer_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
