WITH hospitals AS (
    SELECT hospital_id FROM bed_utilization
    UNION SELECT hospital_id FROM admissions
    UNION SELECT hospital_id FROM emergency_visits
),
beds AS (
    SELECT hospital_id, count(*) AS beds, count(*) FILTER (occupancy_status = 'Occupied') AS occupied,
        count(*) FILTER (occupancy_status = 'Available') AS available
    FROM bed_utilization
    GROUP BY ALL
),
movements AS (
    SELECT hospital_id,
        count(*) FILTER (TRY_CAST(admit_date AS TIMESTAMP)::DATE = '2024-12-31') AS came,
        count(*) FILTER (TRY_CAST(discharge_date AS TIMESTAMP)::DATE = '2024-12-31') AS went
    FROM admissions
    GROUP BY ALL
),
visits AS (
    SELECT hospital_id, count(*) AS arrived, avg(wait_time_minutes) AS waited
    FROM (SELECT DISTINCT * FROM emergency_visits WHERE arrival_datetime::DATE = '2024-12-31')
    GROUP BY ALL
)
SELECT
    hospital_id,
    DATE '2024-12-31' AS report_date,
    coalesce(beds, 0) AS total_beds,
    coalesce(occupied, 0) AS occupied_beds,
    coalesce(available, 0) AS available_beds,
    100.0 * occupied / beds AS bed_occupancy_pct,
    coalesce(came, 0) AS admissions_today,
    coalesce(went, 0) AS discharges_today,
    coalesce(arrived, 0) AS ed_visits_today,
    waited AS avg_ed_wait_minutes_today
FROM hospitals
LEFT JOIN beds USING (hospital_id)
LEFT JOIN movements USING (hospital_id)
LEFT JOIN visits USING (hospital_id)
WHERE hospital_id IS NOT NULL
