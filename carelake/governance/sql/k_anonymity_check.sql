WITH sizes AS (
    SELECT count(*) AS members
    FROM patients
    WHERE gender IS NOT NULL AND address_state IS NOT NULL AND TRY_CAST(dob AS DATE) IS NOT NULL
    GROUP BY gender, year(TRY_CAST(dob AS DATE)), address_state
)
SELECT
    5 AS k_requested,
    count(*) AS total_groups,
    min(members) AS min_group_size,
    count(*) FILTER (members < 5) AS violated_groups,
    coalesce(sum(members) FILTER (members < 5), 0)::BIGINT AS exposed_patients,
    (SELECT count(*) FROM patients) - coalesce(sum(members), 0)::BIGINT AS skipped_patients,
    violated_groups = 0 AS satisfied
FROM sizes
