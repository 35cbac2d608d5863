WITH bundles AS (
    SELECT model_name, local_time::DATE AS event_date, recipient_id,
           max(score) AS top_score,
           count(*) FILTER (score >= 0.5) AS alert_count,
           count(DISTINCT user_id) FILTER (score >= 0.5) AS alert_senders,
           coalesce(sum(amount) FILTER (score >= 0.5), 0) AS alert_amount
    FROM transfer_scores
    JOIN ${clean_transfers} USING (transfer_id)
    WHERE isfinite(score) AND recipient_id IS NOT NULL AND local_time IS NOT NULL
    GROUP BY ALL
)
SELECT model_name, event_date, (row_number() OVER queue)::INTEGER AS rank_no, * EXCLUDE (model_name, event_date)
FROM bundles
WINDOW queue AS (PARTITION BY model_name, event_date ORDER BY top_score DESC, alert_count DESC, recipient_id)
QUALIFY rank_no <= 20
