WITH RECURSIVE used AS (
    SELECT * FROM ${clean_transfers} WHERE split IN ('warmup', 'train') AND user_id <> recipient_id
), accounts AS (
    SELECT account_id,
           account_id IN (SELECT recipient_id FROM used WHERE is_fraud = 1) AS is_known,
           account_id IN (SELECT user_id FROM used) AS sends
    FROM (SELECT user_id AS account_id FROM used UNION SELECT recipient_id FROM used)
), known AS (
    SELECT account_id, 1 / count(*) OVER () AS part FROM accounts WHERE is_known
), shares AS (
    SELECT user_id AS giver, recipient_id AS taker, 0.85::DOUBLE / count(*) OVER (PARTITION BY user_id) AS share
    FROM used
    UNION ALL
    SELECT accounts.account_id, known.account_id, IF(sends, 0.15, 1) * part FROM accounts, known
), risks AS (
    SELECT 0 AS iteration, account_id, part AS risk FROM known
    UNION ALL
    SELECT iteration + 1, taker, sum(risk * share)
    FROM risks
    JOIN shares ON giver = account_id
    WHERE iteration < 20
    GROUP BY iteration, taker
)
SELECT account_id, is_known, coalesce(risk, 0) AS risk
FROM accounts
LEFT JOIN (SELECT * FROM risks WHERE iteration = 20) USING (account_id)
