SELECT model_name,
       least(greatest(floor(score * 10), 0), 9)::INTEGER AS bin_no,
       count(*) AS row_count,
       avg(score) AS mean_score,
       avg(is_fraud) AS fraud_rate,
       avg((score - is_fraud) ** 2) AS brier_score
FROM ${usable_scores}
GROUP BY ALL
