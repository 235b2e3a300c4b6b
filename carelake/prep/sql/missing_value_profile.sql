WITH profiles AS (
    SELECT 'patients' AS table_name, *
    FROM (UNPIVOT (SELECT {type: typeof(min(COLUMNS(*))), known: count(COLUMNS(*)), rows: count(*)} FROM patients) ON *)
    UNION ALL
    SELECT 'admissions', *
    FROM (UNPIVOT (SELECT {type: typeof(min(COLUMNS(*))), known: count(COLUMNS(*)), rows: count(*)}
        FROM admissions) ON *)
    UNION ALL
    SELECT 'lab_results', *
    FROM (UNPIVOT (SELECT {type: typeof(min(COLUMNS(*))), known: count(COLUMNS(*)), rows: count(*)}
        FROM lab_results) ON *)
)
SELECT
    table_name,
    name AS column_name,
    replace(lower(value.type), 'varchar', 'string') AS data_type,
    value.rows - value.known AS missing_n,
    100.0 * missing_n / value.rows AS missing_pct
FROM profiles
WHERE missing_n > 0
