WITH used AS (
    SELECT * FROM transfers WHERE user_id <> recipient_id
), contacts AS (
    SELECT *, count(*) OVER (PARTITION BY account) AS size,
           account IN (SELECT recipient_id FROM used WHERE is_fraud = 1) AS received_fraud
    FROM (SELECT user_id AS account, recipient_id AS contact FROM used UNION SELECT recipient_id, user_id FROM used)
)
SELECT a.account AS account_a, b.account AS account_b, a.size AS contacts_a, b.size AS contacts_b,
       count(*) AS shared_contacts, count(*) / (a.size + b.size - count(*)) AS similarity,
       a.received_fraud::INT + b.received_fraud::INT AS fraud_recipients
FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.account < b.account
GROUP BY a.account, b.account, a.size, b.size, a.received_fraud, b.received_fraud
HAVING shared_contacts >= 3 AND similarity >= 0.5
