WITH visits AS (SELECT DISTINCT *, hour(arrival_datetime) AS hour_of_day FROM emergency_visits),
peaks AS (SELECT hour_of_day FROM visits GROUP BY hour_of_day ORDER BY count(*) DESC, hour_of_day LIMIT 3)
SELECT
    dayofweek(arrival_datetime) AS dow_num,
    hour_of_day,
    strftime(arrival_datetime, '%a') AS day_of_week,
    count(*) AS visit_count,
    count(*) FILTER (triage_level <= 2) AS high_acuity_count,
    count(*) FILTER (left_without_seen) AS lwbs_count,
    avg(wait_time_minutes) AS avg_wait_minutes,
    avg(trunc(epoch(discharge_datetime - arrival_datetime) / 60)) AS avg_ed_minutes,
    hour_of_day IN (SELECT hour_of_day FROM peaks) AS peak_hour
FROM visits
GROUP BY dow_num, hour_of_day, day_of_week
