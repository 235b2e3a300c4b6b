WITH cells AS (
    SELECT
        unnest(['result_numeric', 'reference_range_low', 'reference_range_high']) AS column_name,
        unnest([result_numeric, reference_range_low, reference_range_high]) AS amount
    FROM lab_results
),
fences AS (
    SELECT column_name, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3, q3 - q1 AS iqr,
        q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM (SELECT unnest(['result_numeric', 'reference_range_low', 'reference_range_high']) AS column_name)
    LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT
    fences.*,
    count(*) FILTER (lower_fence - amount > 1e-9 OR amount - upper_fence > 1e-9) AS n_outliers,
    100.0 * n_outliers / nullif(count(cells.column_name), 0) AS outlier_pct
FROM fences LEFT JOIN cells USING (column_name)
GROUP BY fences.column_name, q1, q3, iqr, lower_fence, upper_fence
