WITH parties AS (
    SELECT transfer_id, micros, unnest(['sender', 'recipient']) AS party_role, unnest([user_id, recipient_id]) AS party
    FROM ${clean_transfers}
    WHERE event_time IS NOT NULL
), profiles AS (
    SELECT transfer_id,
           party_role,
           count(*) AS trans_count,
           avg(amount) AS trans_amount_mean,
           coalesce(sum(amount), 0) AS trans_amount_sum,
           count(DISTINCT merchant_id) AS trans_unique_merchants,
           count(DISTINCT merchant_type) AS trans_unique_merchant_types,
           avg(transaction_successful::INTEGER) AS trans_success_rate,
           min(p.micros - c.micros) / 3.6e9 AS hours_since_card
    FROM parties p
    JOIN ${clean_cards} c ON c.user_id = p.party AND c.micros < p.micros
    GROUP BY transfer_id, party_role
)
SELECT * FROM (SELECT transfer_id, party_role FROM parties) LEFT JOIN profiles USING (transfer_id, party_role)
