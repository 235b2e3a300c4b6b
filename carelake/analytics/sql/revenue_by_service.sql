SELECT
    hospital_id,
    service_type,
    count(*) AS invoice_count,
    sum(gross_amount) AS gross_revenue,
    coalesce(sum(insurance_adjustment), 0) + coalesce(sum(contractual_adjustment), 0) AS total_adjustments,
    coalesce(sum(insurance_paid), 0) AS insurance_collected,
    coalesce(sum(patient_paid), 0) AS patient_collected,
    coalesce(sum(amount_due), 0) AS outstanding_ar,
    100 * (insurance_collected + patient_collected) / nullif(gross_revenue, 0) AS collection_rate_pct,
    count(*) FILTER (bad_debt_flag) AS bad_debt_count,
    coalesce(sum(amount_due) FILTER (bad_debt_flag), 0) AS bad_debt_amount
FROM billing
WHERE service_date >= '2024-01-01'
GROUP BY hospital_id, service_type
