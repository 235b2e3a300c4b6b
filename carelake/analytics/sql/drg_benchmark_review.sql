WITH scoped AS (
    SELECT unnest([hospital_id, 'All hospitals']) AS scope, *
    FROM admissions WHERE drg_code IS NOT NULL AND discharge_status <> 'Still Admitted'
),
figures AS (
    SELECT scope, drg_code, count(*) AS discharges,
        coalesce(sum(actual_cost) FILTER (isfinite(actual_cost)), 0) / count(*) AS cost_per_discharge,
        avg(floor(epoch(TRY_CAST(discharge_date AS TIMESTAMP) - TRY_CAST(admit_date AS TIMESTAMP)) / 86400)) AS avg_los,
        avg(100 * readmission_within_30d::INT) FILTER (discharge_status NOT IN ('Expired', 'Dead', 'Deceased'))
            AS readmission_pct
    FROM scoped WHERE scope IS NOT NULL GROUP BY ALL
)
SELECT own.scope, drg_code, own.discharges, own.cost_per_discharge,
    own.cost_per_discharge / nullif(network.cost_per_discharge, 0) AS cost_index,
    own.avg_los, own.avg_los / nullif(network.avg_los, 0) AS los_index, own.readmission_pct,
    CASE drg_code WHEN '291' THEN 20.0 WHEN '194' THEN 16.1 WHEN '871' THEN 18.5 WHEN '190' THEN 17.8
        WHEN '470' THEN 4.7 END::DOUBLE AS national_pct,
    own.readmission_pct / national_pct AS readmission_index
FROM figures own JOIN figures network USING (drg_code)
WHERE network.scope = 'All hospitals'
