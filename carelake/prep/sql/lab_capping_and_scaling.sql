WITH tests AS (
    SELECT
        test_name,
        avg(result_numeric) AS mean, stddev_pop(result_numeric) AS deviation,
        min(result_numeric) AS low, max(result_numeric) - low AS spread,
        quantile_cont(result_numeric, 0.25) AS q1, median(result_numeric) AS middle,
        quantile_cont(result_numeric, 0.75) AS q3, q3 - q1 AS iqr
    FROM lab_results
    GROUP BY test_name
)
SELECT
    result_id,
    test_name,
    result_numeric,
    q1 - 1.5 * iqr - result_numeric > 1e-9 OR result_numeric - (q3 + 1.5 * iqr) > 1e-9 AS is_outlier,
    least(greatest(result_numeric, q1 - 1.5 * iqr), q3 + 1.5 * iqr) AS capped_value,
    (result_numeric - mean) / if(deviation = 0, 1, deviation) AS z_score,
    (result_numeric - low) / if(spread = 0, 1, spread) AS minmax_score,
    (result_numeric - middle) / if(iqr = 0, 1, iqr) AS robust_score
FROM lab_results JOIN tests USING (test_name)
WHERE result_numeric IS NOT NULL
