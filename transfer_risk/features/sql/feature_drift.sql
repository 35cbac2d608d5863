WITH features AS ${feature_table},
rounded AS (
    SELECT feature, split, round(value, 6) AS value FROM ${feature_values}
), deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(value ORDER BY value) FILTER (split = 'train' AND value IS NOT NULL) AS sorted
        FROM rounded
        GROUP BY feature
    )
), counts AS (
    SELECT feature,
           IF(value IS NULL, 10, len([edge FOR edge IN edges IF edge < value])) AS bin_no,
           count(*) FILTER (split = 'train') AS train,
           count(*) FILTER (split = 'val') AS val,
           count(*) FILTER (split = 'test') AS test
    FROM rounded
    JOIN deciles USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT feature, split, bin_no, train / sum(train) OVER compared AS p, later / sum(later) OVER compared AS q
    FROM (SELECT *, unnest(['val', 'test']) AS split, unnest([val, test]) AS later FROM counts)
    WINDOW compared AS (PARTITION BY feature, split)
    QUALIFY sum(train) OVER compared > 0 AND sum(later) OVER compared > 0
)
SELECT feature,
       split,
       sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4))) AS psi,
       sum(IF(bin_no = 10, p, 0)) AS train_null_share,
       sum(IF(bin_no = 10, q, 0)) AS null_share
FROM shares
GROUP BY feature, split
