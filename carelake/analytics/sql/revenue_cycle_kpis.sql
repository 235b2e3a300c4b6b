SELECT
    date_trunc('month', billing_date)::DATE AS bill_month,
    hospital_id,
    count(*) AS invoice_count,
    sum(gross_amount) AS gross_revenue,
    coalesce(sum(insurance_adjustment), 0) + coalesce(sum(contractual_adjustment), 0) AS adjustments,
    gross_revenue - adjustments AS net_revenue,
    coalesce(sum(insurance_paid), 0) + coalesce(sum(patient_paid), 0) AS collected,
    100 * collected / nullif(net_revenue, 0) AS collection_rate_pct,
    coalesce(sum(amount_due), 0) AS outstanding_ar,
    30 * outstanding_ar / nullif(gross_revenue, 0) AS days_in_ar,
    coalesce(sum(amount_due) FILTER (bad_debt_flag), 0) AS bad_debt,
    100 * bad_debt / nullif(gross_revenue, 0) AS bad_debt_rate_pct,
    avg(DATE '2024-12-31' - billing_date) FILTER (payment_status NOT IN ('Paid', 'Written Off')) AS avg_days_outstanding
FROM billing
GROUP BY bill_month, hospital_id
