WITH yearly AS (
    SELECT disease_name, year(TRY_CAST(diagnosis_date AS DATE)) AS diagnosis_year, count(DISTINCT patient_id) AS people
    FROM diagnoses
    WHERE diagnosis_type = 'Primary'
    GROUP BY ALL
)
SELECT
    disease_name,
    max(people) FILTER (diagnosis_year = 2022) AS cnt_2022,
    max(people) FILTER (diagnosis_year = 2023) AS cnt_2023,
    max(people) FILTER (diagnosis_year = 2024) AS cnt_2024,
    100.0 * (cnt_2023 - cnt_2022) / nullif(cnt_2022, 0) AS growth_2023_pct,
    100.0 * (cnt_2024 - cnt_2023) / nullif(cnt_2023, 0) AS growth_2024_pct,
    100.0 * (cnt_2024 - cnt_2022) / nullif(cnt_2022, 0) AS growth_total_pct
FROM yearly
GROUP BY disease_name
HAVING cnt_2022 IS NOT NULL AND cnt_2024 IS NOT NULL
ORDER BY growth_2024_pct DESC, disease_name
LIMIT 10
