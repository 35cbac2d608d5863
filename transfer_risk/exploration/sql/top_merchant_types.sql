SELECT (row_number() OVER (ORDER BY count(*) DESC, merchant_type))::INTEGER AS rank_no,
       merchant_type, count(*) AS txn_count
FROM card_txns
WHERE merchant_type IS NOT NULL
GROUP BY merchant_type
QUALIFY rank_no <= 10
