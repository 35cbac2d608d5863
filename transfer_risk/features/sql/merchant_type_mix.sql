SELECT user_id, merchant_type, txn_count, txn_count / sum(txn_count) OVER (PARTITION BY user_id) AS share
FROM ${merchant_type_amounts}
