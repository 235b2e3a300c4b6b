SELECT
    ward,
    hour(occupancy_start) AS hour_of_day,
    count(*) AS observations,
    100 * avg((occupancy_status = 'Occupied')::INT) AS avg_occupancy_pct
FROM bed_utilization
WHERE occupancy_start IS NOT NULL
GROUP BY ALL
