SELECT DISTINCT
    visit_id, patient_id, hospital_id, arrival_datetime, triage_level, disposition,
    trunc(epoch(discharge_datetime - arrival_datetime) / 60)::BIGINT AS total_ed_minutes
FROM emergency_visits
