WITH known AS (
    SELECT patient_id, test_name, max(result_numeric) AS amount
    FROM lab_results
    WHERE test_name IN ('HbA1c', 'Glucose', 'Creatinine', 'Hemoglobin')
        AND patient_id IS NOT NULL AND result_numeric IS NOT NULL
    GROUP BY ALL
),
slots AS (
    SELECT *
    FROM (SELECT DISTINCT patient_id, unnest(['HbA1c', 'Glucose', 'Creatinine', 'Hemoglobin']) AS test_name FROM known)
    LEFT JOIN known USING (patient_id, test_name)
),
distances AS (
    SELECT own.patient_id, other.patient_id AS donor_id, round(avg((own.amount - other.amount) ** 2), 9) AS distance
    FROM known own JOIN known other USING (test_name)
    GROUP BY ALL
),
donations AS (
    SELECT slots.patient_id, slots.test_name, donor.amount
    FROM slots
    JOIN distances USING (patient_id)
    JOIN known donor ON donor.patient_id = donor_id AND donor.test_name = slots.test_name
    WHERE slots.amount IS NULL
    QUALIFY row_number() OVER (PARTITION BY slots.patient_id, slots.test_name ORDER BY distance, donor_id) <= 5
),
filled AS (
    SELECT patient_id, test_name, amount AS own, coalesce(amount, donated, overall) AS amount
    FROM slots
    LEFT JOIN (SELECT patient_id, test_name, avg(amount) AS donated FROM donations GROUP BY ALL)
        USING (patient_id, test_name)
    LEFT JOIN (SELECT test_name, avg(amount) AS overall FROM known GROUP BY ALL) USING (test_name)
)
SELECT
    patient_id,
    max(amount) FILTER (test_name = 'HbA1c') AS hba1c,
    max(amount) FILTER (test_name = 'Glucose') AS glucose,
    max(amount) FILTER (test_name = 'Creatinine') AS creatinine,
    max(amount) FILTER (test_name = 'Hemoglobin') AS hemoglobin,
    count(amount) - count(own) AS imputed_count
FROM filled
GROUP BY patient_id
