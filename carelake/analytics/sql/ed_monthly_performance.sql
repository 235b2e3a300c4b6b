SELECT
    hospital_id,
    year(arrival_datetime) AS arrival_year,
    month(arrival_datetime) AS arrival_month,
    count(*) AS total_ed_visits,
    avg(wait_time_minutes) AS avg_wait_minutes,
    avg(door_to_doc_minutes) AS avg_door_to_doc_minutes,
    avg(trunc(epoch(discharge_datetime - arrival_datetime) / 60)) AS avg_total_ed_minutes,
    count(*) FILTER (admitted_flag) AS admitted_count,
    count(*) FILTER (left_without_seen) AS lwbs_count,
    count(*) FILTER (return_within_72h) AS return_72h_count,
    100 * avg(admitted_flag::INT) AS admission_rate_pct,
    100 * avg(left_without_seen::INT) AS lwbs_rate_pct
FROM (SELECT DISTINCT * FROM emergency_visits)
GROUP BY ALL
