WITH spending AS (
    SELECT *, CASE WHEN user_id IN (SELECT recipient_id FROM transfers WHERE is_fraud = 1) THEN 'fraud_recipient'
                   WHEN user_id IN (SELECT user_id FROM transfers WHERE is_fraud = 1) THEN 'fraud_sender'
                   ELSE 'other' END AS cohort
    FROM ${clean_cards}
    WHERE user_id IS NOT NULL AND merchant_type IS NOT NULL
)
SELECT cohort,
       merchant_type,
       count(DISTINCT user_id) AS user_count,
       count(*) AS txn_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS txn_share,
       avg(amount) AS amount_mean,
       avg(transaction_successful::INTEGER) AS success_rate
FROM spending
GROUP BY cohort, merchant_type
