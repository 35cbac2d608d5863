WITH RECURSIVE used AS (
    SELECT * FROM ${clean_transfers}
    WHERE split IN ('warmup', 'train') AND user_id IS NOT NULL AND recipient_id IS NOT NULL
), links AS (
    SELECT user_id AS a, recipient_id AS b FROM used UNION SELECT recipient_id, user_id FROM used
), reached (account_id, hops, nearest_known) USING KEY (account_id) AS (
    SELECT DISTINCT recipient_id, 0, recipient_id FROM used WHERE is_fraud = 1
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_known)
    FROM reached
    JOIN links ON account_id = a
    WHERE b NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM (SELECT DISTINCT a AS account_id FROM links) LEFT JOIN reached USING (account_id)
