WITH cleaned AS (
    SELECT
        hospital_id,
        ward,
        trunc(epoch(cleaning_end - cleaning_start) / 60)::BIGINT AS cleaning,
        epoch(occupancy_end - occupancy_start) / 3600 AS in_use
    FROM bed_utilization
    WHERE cleaning IS NOT NULL
)
SELECT
    hospital_id,
    ward,
    count(*) AS turnover_events,
    avg(cleaning) AS avg_cleaning_minutes,
    quantile_cont(cleaning, 0.5) AS median_cleaning_minutes,
    quantile_cont(cleaning, 0.9) AS p90_cleaning_minutes,
    max(cleaning) AS max_cleaning_minutes,
    avg(in_use) AS avg_hours_occupied,
    quantile_cont(in_use, 0.5) AS median_hours_occupied
FROM cleaned
GROUP BY ALL
