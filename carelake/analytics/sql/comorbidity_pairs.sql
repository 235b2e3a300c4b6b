WITH ongoing AS (
    SELECT DISTINCT patient_id, disease_name FROM diagnoses WHERE chronic_flag AND status IN ('Active', 'Chronic')
)
SELECT
    one.disease_name AS disease_1,
    other.disease_name AS disease_2,
    count(*) AS co_occurrence_count,
    rank() OVER (ORDER BY co_occurrence_count DESC) AS rank_by_frequency
FROM ongoing one JOIN ongoing other USING (patient_id)
WHERE disease_1 < disease_2
GROUP BY disease_1, disease_2
ORDER BY co_occurrence_count DESC, disease_1, disease_2
LIMIT 20
