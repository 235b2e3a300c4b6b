WITH reasons(test, direction, bound, reason) AS (
    VALUES
        ('Potassium', 1, 6.5, 'Critical Hyperkalemia'), ('Potassium', -1, 2.5, 'Critical Hypokalemia'),
        ('Sodium', 1, 160, 'Critical Hypernatremia'), ('Sodium', -1, 120, 'Critical Hyponatremia'),
        ('Glucose', 1, 500, 'Critical Hyperglycemia'), ('Glucose', -1, 40, 'Critical Hypoglycemia'),
        ('Troponin I', 1, 2, 'Elevated Troponin - STEMI Risk'), ('INR', 1, 5, 'Critical Coagulopathy'),
        ('Hemoglobin', -1, 7, 'Critical Anemia'), ('Platelets', -1, 50, 'Critical Thrombocytopenia')
)
SELECT
    result_id, patient_id, hospital_id, ordering_doctor_id, test_name, result_numeric,
    resulted AS resulted_datetime,
    epoch(TIMESTAMP '2025-01-01' - resulted) / 3600 AS hours_since_result,
    coalesce(reason, 'Other Critical Value') AS critical_reason
FROM (SELECT *, TRY_CAST(resulted_datetime AS TIMESTAMP) AS resulted FROM lab_results)
LEFT JOIN reasons ON test = test_name AND sign(result_numeric - bound) = direction
WHERE critical_flag AND result_status IN ('Final', 'Preliminary') AND resulted >= '2024-12-31'
