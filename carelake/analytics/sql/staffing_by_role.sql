WITH sums AS (
    SELECT employee_type, shift_type, count(*) AS scheduled_shifts,
        count(*) FILTER (status = 'Completed') AS completed_shifts,
        count(*) FILTER (status = 'Called Off') AS called_off_shifts,
        completed_shifts / count(*) AS completion_rate,
        coalesce(sum(scheduled_hours) FILTER (isfinite(scheduled_hours)), 0) AS scheduled_hours,
        coalesce(sum(actual_hours) FILTER (isfinite(actual_hours)), 0) AS actual_hours,
        coalesce(sum(overtime_hours) FILTER (isfinite(overtime_hours)), 0) AS overtime_hours,
        avg(patients_assigned) AS avg_patients
    FROM (SELECT DISTINCT * FROM staff_schedule)
    GROUP BY employee_type, shift_type
)
SELECT * EXCLUDE (avg_patients), 100 * actual_hours / nullif(scheduled_hours, 0) AS utilization_pct,
    sum(overtime_hours) OVER (PARTITION BY employee_type) AS role_overtime_hours, avg_patients
FROM sums
