WITH logs AS (
    SELECT is_fraud, ln(1 + amount) AS x FROM ${clean_transfers} WHERE is_fraud IN (0, 1) AND amount > -1
), ranges AS (
    SELECT is_fraud, count(*) AS class_rows,
           min(x) - IF(min(x) = max(x), 0.5, 0) AS low,
           IF(min(x) = max(x), 1, max(x) - min(x)) / 50 AS width
    FROM logs
    GROUP BY is_fraud
), bins AS (
    SELECT *, low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high
    FROM (SELECT *, unnest(range(50))::INTEGER AS bin_no FROM ranges)
)
SELECT bins.is_fraud, bin_no, bin_low, bin_high, count(x) AS row_count, count(x) / (class_rows * width) AS density
FROM bins
LEFT JOIN logs ON logs.is_fraud = bins.is_fraud AND x >= bin_low AND (x < bin_high OR bin_no = 49)
GROUP BY bins.is_fraud, bin_no, bin_low, bin_high, class_rows, width
