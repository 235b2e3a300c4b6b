SELECT
    claim_id,
    claim_amount / if(approved_amount = 0, 1, approved_amount) AS claim_approval_ratio,
    if(insurance_plan_type IS NULL, NULL, claim_amount / if(plan_mean = 0, 1, plan_mean)) AS claim_vs_plan_avg,
    patient_responsibility / if(claim_amount = 0, 1, claim_amount) AS pt_responsibility_pct,
    avg((claim_status = 'Denied')::INT) OVER (PARTITION BY insurance_provider) AS provider_denial_rate,
    count(*) OVER (PARTITION BY patient_id) AS patient_claim_frequency,
    claim_amount % 100 = 0 AS is_round_amount,
    fmod(claim_amount, 1000) BETWEEN 950 AND 999 OR fmod(claim_amount, 5000) BETWEEN 4900 AND 4999
        AS just_under_threshold,
    coalesce(submission_date - service_date, 0) AS days_to_submit,
    days_to_submit > 90 AS late_submission
FROM (SELECT *, avg(claim_amount) OVER (PARTITION BY insurance_plan_type) AS plan_mean FROM insurance_claims)
