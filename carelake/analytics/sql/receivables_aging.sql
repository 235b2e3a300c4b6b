WITH open_invoices AS (
    SELECT amount_due, least(5, greatest(1, ceil((DATE '2024-12-31' - billing_date) / 30)))::INT AS bucket_order
    FROM billing
    WHERE amount_due > 0 AND payment_status NOT IN ('Paid', 'Written Off', 'Charity Care')
)
SELECT
    ['0-30 days', '31-60 days', '61-90 days', '91-120 days', '120+ days'][bucket_order] AS ar_bucket,
    bucket_order,
    count(*) AS invoice_count,
    sum(amount_due) AS total_ar,
    100 * total_ar / (SELECT sum(amount_due) FROM open_invoices) AS pct_of_total_ar
FROM open_invoices
GROUP BY bucket_order
