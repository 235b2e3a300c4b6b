SELECT
    unnest(['parquet', 'csv', 'json']) AS source_format,
    visit_id, hospital_id, arrival_datetime, discharge_datetime, triage_level, chief_complaint, admitted_flag
FROM emergency_visits
