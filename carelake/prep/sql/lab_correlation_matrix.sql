WITH tests AS (
    SELECT unnest([
        'HbA1c', 'Creatinine', 'BUN', 'Sodium', 'Potassium', 'Hemoglobin', 'WBC', 'BNP', 'Troponin I', 'Glucose'
    ]) AS test_name
),
means AS (
    SELECT patient_id, test_name, avg(result_numeric) AS amount
    FROM lab_results JOIN tests USING (test_name)
    WHERE patient_id IS NOT NULL AND result_numeric IS NOT NULL
    GROUP BY patient_id, test_name
    QUALIFY count(*) OVER (PARTITION BY patient_id) >= 3
)
SELECT
    a.test_name AS test_a,
    b.test_name AS test_b,
    count(y.amount) AS patients,
    nullif(corr(x.amount, y.amount), 'NaN'::DOUBLE) AS correlation
FROM tests a
JOIN tests b ON a.test_name < b.test_name
LEFT JOIN means x ON x.test_name = a.test_name
LEFT JOIN means y ON y.test_name = b.test_name AND y.patient_id = x.patient_id
GROUP BY ALL
