WITH stays AS (
    SELECT *, floor(epoch(discharged - admitted) / 86400) AS los
    FROM (
        SELECT *, TRY_CAST(admit_date AS TIMESTAMP) AS admitted, TRY_CAST(discharge_date AS TIMESTAMP) AS discharged
        FROM admissions
    )
),
lengths AS (
    SELECT least(greatest(los, 0.5), 90) AS truth, least(greatest(expected_los_days::DOUBLE, 0.5), 90) AS guess
    FROM stays
    WHERE los IS NOT NULL AND expected_los_days IS NOT NULL
)
SELECT
    count(*) AS stays,
    avg(abs(guess - truth)) AS mae,
    sqrt(avg((guess - truth) ** 2)) AS rmse,
    1 - sum((guess - truth) ** 2) / nullif(sum((truth - (SELECT avg(truth) FROM lengths)) ** 2), 0) AS r2,
    avg(100 * abs(guess - truth) / truth) FILTER (truth > 1) AS mape,
    avg(([truth <= edge FOR edge IN [1, 3, 7, 14, 30]] = [guess <= edge FOR edge IN [1, 3, 7, 14, 30]])::INT)
        AS bucket_accuracy
FROM lengths
