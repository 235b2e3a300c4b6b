SELECT
    disposition,
    count(*) AS visit_count,
    avg(wait_time_minutes) AS avg_wait_minutes,
    avg(door_to_doc_minutes) AS avg_door_to_doc_minutes,
    avg(trunc(epoch(discharge_datetime - arrival_datetime) / 60)) AS avg_ed_minutes,
    100.0 * visit_count / sum(visit_count) OVER () AS share_pct
FROM (SELECT DISTINCT * FROM emergency_visits)
GROUP BY disposition
