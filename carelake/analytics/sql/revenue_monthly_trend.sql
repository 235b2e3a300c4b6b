WITH months AS (
    SELECT
        date_trunc('month', service_date)::DATE AS service_month,
        sum(gross_amount) AS gross_revenue,
        sum(coalesce(insurance_paid, 0) + coalesce(patient_paid, 0)) AS collected_revenue
    FROM billing
    GROUP BY ALL
)
SELECT
    *,
    100 * collected_revenue / nullif(gross_revenue, 0) AS collection_rate_pct,
    gross_revenue - lag(gross_revenue) OVER by_month AS mom_change,
    100 * (gross_revenue / nullif(lag(gross_revenue, 12) OVER by_month, 0) - 1) AS yoy_growth_pct
FROM months
WINDOW by_month AS (ORDER BY service_month)
