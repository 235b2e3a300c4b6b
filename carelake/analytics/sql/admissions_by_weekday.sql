SELECT weekday_num, count(admitted) AS admissions,
    count(admitted) / nullif(count(DISTINCT admitted), 0) AS avg_daily_admissions
FROM range(7) week(weekday_num)
LEFT JOIN (SELECT TRY_CAST(admit_date AS TIMESTAMP)::DATE AS admitted FROM admissions)
    ON isodow(admitted) - 1 = weekday_num
GROUP BY weekday_num
