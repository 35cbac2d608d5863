WITH arrivals AS (
    SELECT *, max(micros) OVER (ORDER BY transfer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM ${clean_transfers}
), counts AS (
    SELECT 'transfers' AS log_name,
           count(*) AS total_rows,
           count(*) - count(user_id) AS null_user,
           count(*) - count(event_time) AS null_time,
           count(*) - count(amount) AS missing_amount,
           count(*) FILTER (amount <= 0) AS non_positive_amount,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (transfer_id) FROM transfers)) AS repeated,
           count(*) - count(recipient_id) AS null_recipient,
           count(*) FILTER (user_id = recipient_id) AS self_transfer,
           count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS bad_label,
           count(*) FILTER (micros < newest - 3600000000) AS late
    FROM arrivals
    UNION ALL BY NAME
    SELECT 'cards' AS log_name,
           count(*) AS total_rows,
           count(*) - count(user_id) AS null_user,
           count(*) - count(event_time) AS null_time,
           count(*) - count(amount) AS missing_amount,
           count(*) FILTER (amount <= 0) AS non_positive_amount,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns)) AS repeated,
           count(*) FILTER (merchant_id IS NULL OR merchant_type IS NULL) AS null_merchant,
           count(*) - count(transaction_successful) AS null_outcome
    FROM ${clean_cards}
)
SELECT log_name, check_name, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (log_name, total_rows)) INTO NAME check_name VALUE bad_rows)
