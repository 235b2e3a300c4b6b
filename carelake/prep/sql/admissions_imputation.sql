WITH categories AS (
    UNPIVOT (SELECT ward, admission_source, discharge_status, drg_code FROM admissions)
    ON COLUMNS(*) INTO NAME column_name VALUE category
),
modes AS (
    SELECT column_name, first(category ORDER BY copies DESC, category) AS commonest
    FROM (SELECT column_name, category, count(*) AS copies FROM categories GROUP BY ALL)
    GROUP BY column_name
)
SELECT
    admission_id,
    coalesce(icu_hours, median(icu_hours) OVER ()) AS icu_hours,
    coalesce(expected_los_days, median(expected_los_days) OVER ()) AS expected_los_days,
    coalesce(actual_cost, median(actual_cost) OVER ()) AS actual_cost,
    coalesce(insurance_approved_cost, median(insurance_approved_cost) OVER ()) AS insurance_approved_cost,
    coalesce(ward, (SELECT commonest FROM modes WHERE column_name = 'ward')) AS ward,
    coalesce(admission_source, (SELECT commonest FROM modes WHERE column_name = 'admission_source'))
        AS admission_source,
    coalesce(discharge_status, (SELECT commonest FROM modes WHERE column_name = 'discharge_status'))
        AS discharge_status,
    coalesce(drg_code, (SELECT commonest FROM modes WHERE column_name = 'drg_code')) AS drg_code
FROM admissions
