SELECT
    hospital_id,
    ward,
    bed_type,
    count(*) AS total_managed_beds,
    count(*) FILTER (occupancy_status = 'Occupied') AS occupied_beds,
    count(*) FILTER (occupancy_status = 'Available') AS available_beds,
    count(*) FILTER (occupancy_status = 'Housekeeping') AS in_housekeeping,
    count(*) FILTER (occupancy_status = 'Maintenance') AS in_maintenance,
    count(*) FILTER (occupancy_status = 'Blocked') AS blocked_beds,
    100.0 * occupied_beds / total_managed_beds AS occupancy_rate_pct
FROM bed_utilization
GROUP BY hospital_id, ward, bed_type
