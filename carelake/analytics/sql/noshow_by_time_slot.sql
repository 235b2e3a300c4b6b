SELECT
    dayofweek(appointment_date) AS dow_num,
    dayname(appointment_date) AS day_of_week,
    coalesce(
        (
            SELECT arg_min(slot, ends)
            FROM (VALUES
                ('Early Morning (before 9am)', '09:00'), ('Morning (9am-12pm)', '12:00'),
                ('Lunch (12pm-2pm)', '14:00'), ('Afternoon (2pm-5pm)', '17:00')
            ) slots(slot, ends)
            WHERE appointment_time < ends
        ),
        'Evening (after 5pm)'
    ) AS time_slot,
    count(*) AS total_appointments,
    count(*) FILTER (appointment_status = 'No-Show') AS no_shows,
    100.0 * no_shows / total_appointments AS no_show_rate_pct
FROM appointments
GROUP BY dow_num, day_of_week, time_slot
