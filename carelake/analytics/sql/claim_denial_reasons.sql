WITH refused AS (SELECT * FROM insurance_claims WHERE claim_status IN ('Denied', 'Partially Approved'))
SELECT denial_reason, count(*) AS claims, 100.0 * claims / (SELECT count(*) FROM refused) AS share_pct
FROM refused
WHERE denial_reason IS NOT NULL
GROUP BY denial_reason
ORDER BY claims DESC, denial_reason
LIMIT 8
