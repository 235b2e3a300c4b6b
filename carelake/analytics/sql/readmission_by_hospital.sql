SELECT
    hospital_id,
    count(*) AS total_admissions,
    count(*) FILTER (readmission_within_30d) AS readmissions,
    100.0 * sum(readmission_within_30d::INT) / count(readmission_within_30d) AS readmission_rate_pct,
    100 * avg(readmission_within_90d::INT) AS readmission_rate_90d_pct,
    CASE
        WHEN readmission_rate_pct > 15.6 THEN 'Above Benchmark'
        WHEN readmission_rate_pct < 12 THEN 'Below Benchmark'
        ELSE 'At Benchmark'
    END AS benchmark_status
FROM admissions
WHERE TRY_CAST(admit_date AS TIMESTAMP) >= '2022-12-31' AND discharge_status <> 'Still Admitted'
GROUP BY hospital_id
