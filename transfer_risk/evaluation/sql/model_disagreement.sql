WITH scores AS ${usable_scores}
SELECT a.model_name AS model_a,
       b.model_name AS model_b,
       a.is_fraud,
       count(*) FILTER (a.score >= 0.5 AND b.score >= 0.5) AS both_flagged,
       count(*) FILTER (a.score >= 0.5 AND b.score < 0.5) AS only_a,
       count(*) FILTER (a.score < 0.5 AND b.score >= 0.5) AS only_b,
       count(*) FILTER (a.score < 0.5 AND b.score < 0.5) AS neither
FROM scores a
JOIN scores b ON a.transfer_id = b.transfer_id AND a.model_name < b.model_name
GROUP BY ALL
