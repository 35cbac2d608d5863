WITH favourites AS (
    SELECT DISTINCT ON (user_id) user_id, merchant_type, share
    FROM ${merchant_type_mix}
    ORDER BY user_id, txn_count DESC, merchant_type
)
SELECT user_id AS account_id,
       coalesce(c.txn_count, 0) AS card_count, c.amount_mean AS card_amount_mean, c.amount_std AS card_amount_std,
       c.amount_min AS card_amount_min, c.amount_max AS card_amount_max, coalesce(c.amount_sum, 0) AS card_amount_sum,
       f.merchant_type AS top_merchant_type, f.share AS top_type_share,
       coalesce(s.transfer_count, 0) AS sent_count, s.amount_mean AS sent_amount_mean, s.amount_std AS sent_amount_std,
       s.amount_min AS sent_amount_min, s.amount_max AS sent_amount_max, coalesce(s.amount_sum, 0) AS sent_amount_sum,
       coalesce(unique_recipients, 0) AS unique_recipients,
       coalesce(r.transfer_count, 0) AS received_count, r.amount_mean AS received_amount_mean,
       r.amount_std AS received_amount_std, r.amount_min AS received_amount_min, r.amount_max AS received_amount_max,
       coalesce(r.amount_sum, 0) AS received_amount_sum, coalesce(unique_senders, 0) AS unique_senders
FROM ${card_amount_stats} c
FULL JOIN favourites f USING (user_id)
FULL JOIN ${sending_profile} s USING (user_id)
FULL JOIN (SELECT recipient_id AS user_id, * FROM ${receiving_profile}) r USING (user_id)
