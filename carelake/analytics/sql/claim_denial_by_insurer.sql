SELECT
    insurance_provider,
    count(*) AS total_claims,
    count(*) FILTER (claim_status = 'Denied') AS denied_claims,
    100.0 * denied_claims / total_claims AS denial_rate_pct,
    coalesce(sum(denied_amount), 0) AS total_denied_amount
FROM insurance_claims
GROUP BY insurance_provider
