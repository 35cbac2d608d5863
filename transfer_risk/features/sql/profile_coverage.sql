WITH parties AS (
    SELECT split, is_fraud, unnest(['sender', 'recipient']) AS party_role, unnest([user_id, recipient_id]) AS party
    FROM ${clean_transfers}
    WHERE split IN ('train', 'val', 'test')
)
SELECT split,
       party_role,
       count(*) AS row_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       count(*) FILTER (user_id IS NULL) AS unprofiled_rows,
       count(*) FILTER (user_id IS NULL AND is_fraud = 1) AS unprofiled_fraud,
       count(DISTINCT party) FILTER (user_id IS NULL) AS unprofiled_accounts
FROM parties
LEFT JOIN ${user_card_profile} ON party = user_id
GROUP BY split, party_role
