WITH RECURSIVE fraud AS (
    SELECT * FROM ${clean_transfers} WHERE is_fraud = 1 AND user_id IS NOT NULL AND recipient_id IS NOT NULL
), links AS (
    SELECT user_id AS a, recipient_id AS b FROM fraud UNION SELECT recipient_id, user_id FROM fraud
), reachable AS (
    SELECT a AS account_id, a AS other FROM links
    UNION
    SELECT account_id, b FROM reachable JOIN links ON other = a
), members AS (
    SELECT account_id, min(other) AS ring_id, count(*) AS ring_accounts FROM reachable GROUP BY account_id
), totals AS (
    SELECT ring_id, count(*) AS ring_transfers, coalesce(sum(amount), 0) AS ring_amount
    FROM fraud
    JOIN members ON account_id = user_id
    GROUP BY ring_id
)
SELECT * FROM members JOIN totals USING (ring_id)
