SELECT
    payment_method,
    count(*) AS invoice_count,
    sum(gross_amount) AS gross_revenue,
    100 * gross_revenue / (SELECT nullif(sum(gross_amount), 0) FROM billing) AS revenue_share_pct,
    avg(gross_amount) AS avg_invoice_amount,
    100 * sum(coalesce(insurance_paid, 0) + coalesce(patient_paid, 0)) / nullif(gross_revenue, 0)
        AS collection_rate_pct,
    avg(DATE '2024-12-31' - billing_date) FILTER (payment_status NOT IN ('Paid', 'Written Off')) AS avg_days_outstanding
FROM billing
GROUP BY payment_method
