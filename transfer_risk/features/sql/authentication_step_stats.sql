WITH tries AS (
    SELECT DISTINCT user_id, card_id, merchant_id, micros, transaction_successful AS approved
    FROM ${clean_cards}
    WHERE micros IS NOT NULL AND user_id IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER in_time AS try_no,
           IF(NOT lag(approved) OVER in_time AND micros - lag(micros) OVER in_time <= 600000000, 0, 1) AS begins
    FROM tries
    WINDOW in_time AS (PARTITION BY user_id, card_id, merchant_id ORDER BY micros, approved NULLS LAST)
), payments AS (
    SELECT user_id, count(*) AS steps, last(approved ORDER BY try_no) AS approved
    FROM (
        SELECT *, sum(begins) OVER (PARTITION BY user_id, card_id, merchant_id ORDER BY try_no) AS payment FROM marked
    )
    GROUP BY user_id, card_id, merchant_id, payment
)
SELECT user_id, count(*) AS payment_count, avg(steps) AS steps_mean, stddev_samp(steps) AS steps_std,
       min(steps) AS steps_min, max(steps) AS steps_max, sum(steps)::BIGINT AS steps_sum,
       count(*) FILTER (steps > 1) AS retried_payments,
       count(*) FILTER (steps > 1 AND approved) AS recovered_payments,
       count(*) FILTER (NOT approved) AS abandoned_payments
FROM payments
GROUP BY user_id
