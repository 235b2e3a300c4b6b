WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
)
SELECT
    drg_code,
    drg_description,
    count(*) AS admissions,
    avg(actual_cost) AS avg_actual_cost,
    avg(insurance_approved_cost) AS avg_approved_revenue,
    avg(margin) AS avg_margin,
    avg(100 * margin / nullif(insurance_approved_cost, 0)) AS margin_pct,
    avg(los) AS avg_los,
    avg_actual_cost / nullif(avg_los, 0) AS cost_per_day
FROM (SELECT *, insurance_approved_cost - actual_cost AS margin FROM stays)
WHERE actual_cost > 0 AND discharge_status <> 'Still Admitted'
GROUP BY drg_code, drg_description
HAVING count(*) >= 50
ORDER BY avg_margin DESC, drg_code, drg_description
LIMIT 25
