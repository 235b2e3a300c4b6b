SELECT
    year(arrival_datetime) AS arrival_year,
    triage_level,
    triage_level_desc,
    count(*) AS visit_count,
    100.0 * visit_count / sum(visit_count) OVER (PARTITION BY arrival_year) AS pct_of_visits,
    avg(wait_time_minutes) AS avg_wait_minutes,
    avg(door_to_doc_minutes) AS avg_door_to_doc_minutes,
    100 * avg(admitted_flag::INT) AS admission_rate_pct
FROM (SELECT DISTINCT * FROM emergency_visits)
GROUP BY arrival_year, triage_level, triage_level_desc
