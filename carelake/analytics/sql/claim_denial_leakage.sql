SELECT
    insurance_provider,
    denial_code,
    count(*) AS total_claims,
    count(*) FILTER (claim_status = 'Denied') AS denied_claims,
    100.0 * denied_claims / total_claims AS denial_rate_pct,
    coalesce(sum(denied_amount), 0) AS total_denied_amount,
    coalesce(sum(approved_amount) FILTER (appeal_flag AND appeal_outcome = 'Approved'), 0) AS recovered_via_appeal
FROM insurance_claims
GROUP BY insurance_provider, denial_code
HAVING total_claims >= 10
ORDER BY total_denied_amount DESC, insurance_provider, denial_code
LIMIT 30
