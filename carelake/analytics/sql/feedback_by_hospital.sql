SELECT hospital_id, count(*) AS responses, avg(overall_rating) AS avg_rating,
    avg(sentiment_score) FILTER (isfinite(sentiment_score)) AS avg_sentiment,
    count(*) FILTER (likelihood_recommend >= 9) AS promoters,
    count(*) FILTER (likelihood_recommend IN (7, 8)) AS passives,
    count(*) FILTER (likelihood_recommend <= 6) AS detractors,
    100 * promoters / responses AS promoter_pct,
    100 * (promoters - detractors) / responses AS nps
FROM (SELECT DISTINCT * FROM patient_feedback)
WHERE hospital_id IS NOT NULL
GROUP BY hospital_id
