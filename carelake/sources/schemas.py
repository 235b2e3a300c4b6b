"""Declared schemas of the raw tables. The first column of each is its key column.

Several feeds deliver dates and timestamps as text, which may be malformed. These columns are declared as strings
and parsed by the jobs, so that one bad value never fails a read.
"""

SCHEMAS = {
    "patients": """
        patient_id string, first_name string, last_name string, gender string, dob string, ethnicity string,
        blood_group string, marital_status string, annual_income_band string, phone_hash string, email_hash string,
        address_city string, address_state string, address_zip string, hospital_id string,
        insurance_provider string, insurance_plan_type string, registration_date string,
        deceased_flag boolean, gdpr_erasure_flag boolean""",
    "admissions": """
        admission_id string, patient_id string, hospital_id string, admit_date string, discharge_date string,
        ward string, admission_type string, admission_source string, discharge_status string,
        drg_code string, drg_description string, icu_hours bigint, surgery_performed boolean,
        readmission_within_30d boolean, readmission_within_90d boolean, expected_los_days bigint,
        actual_cost double, insurance_approved_cost double""",
    "diagnoses": """
        diagnosis_id string, patient_id string, admission_id string, hospital_id string, icd10_code string,
        disease_name string, disease_category string, diagnosis_date string, diagnosis_type string,
        severity string, chronic_flag boolean, status string""",
    "lab_results": """
        result_id string, patient_id string, admission_id string, ordering_doctor_id string, hospital_id string,
        test_name string, test_panel string, result_value string, result_numeric double, unit string,
        reference_range_low double, reference_range_high double, abnormal_flag string, critical_flag boolean,
        collection_datetime string, resulted_datetime string, result_status string""",
    "icu_vitals": """
        event_id bigint, message_key string, payload string, broker_time timestamp,
        topic_partition int, topic_offset bigint""",
    "clinical_notes": """
        note_id string, patient_id string, admission_id string, doctor_id string, hospital_id string,
        note_datetime timestamp, note_type string, clinical_text string, is_signed boolean""",
    "clinical_terms": "term_id bigint, kind string, concept string, phrase string, weight double",
    "appointments": """
        appointment_id string, patient_id string, doctor_id string, specialization string, hospital_id string,
        appointment_date date, appointment_time string, appointment_type string, visit_type string,
        appointment_status string, wait_time_minutes bigint, consultation_minutes bigint, copay_amount double,
        created_at timestamp""",
    "billing": """
        invoice_id string, patient_id string, hospital_id string, service_type string,
        service_date date, billing_date date, gross_amount double, insurance_adjustment double,
        contractual_adjustment double, insurance_paid double, patient_paid double, amount_due double,
        payment_method string, payment_status string, bad_debt_flag boolean""",
    "insurance_claims": """
        claim_id string, patient_id string, hospital_id string, insurance_provider string,
        insurance_plan_type string, claim_type string, service_date date, submission_date date,
        claim_amount double, approved_amount double, denied_amount double, patient_responsibility double,
        claim_status string, denial_reason string, denial_code string, appeal_flag boolean, appeal_outcome string,
        fraud_flag boolean""",
    "emergency_visits": """
        visit_id string, patient_id string, hospital_id string, arrival_datetime timestamp, triage_level bigint,
        triage_level_desc string, chief_complaint string, wait_time_minutes bigint, door_to_doc_minutes bigint,
        disposition string, discharge_datetime timestamp, admitted_flag boolean, left_without_seen boolean,
        return_within_72h boolean""",
    "bed_utilization": """
        bed_id string, hospital_id string, ward string, bed_type string, patient_id string, occupancy_status string,
        occupancy_start timestamp, occupancy_end timestamp, cleaning_start timestamp, cleaning_end timestamp""",
    "hospitals": """
        hospital_id string, hospital_name string, hospital_type string, network_id string, city string, state string,
        total_beds bigint, icu_beds bigint, is_active boolean""",
    "departments": "department_id string, hospital_id string, department_name string, is_active boolean",
    "doctors": """
        doctor_id string, hospital_id string, department_id string, first_name string, last_name string,
        specialization string, joining_date string, is_active boolean""",
    "staff_schedule": """
        schedule_id bigint, employee_id bigint, hospital_id string, employee_type string, shift_type string,
        shift_date date, start_time string, end_time string, scheduled_hours double, actual_hours double,
        overtime_hours double, status string, patients_assigned bigint""",
    "patient_feedback": """
        feedback_id bigint, patient_id string, hospital_id string, doctor_id string, survey_type string,
        survey_date date, overall_rating bigint, likelihood_recommend bigint, comments string,
        sentiment_score double""",
    "imaging_records": """
        image_id bigint, patient_id string, hospital_id string, image_type string, modality string, body_part string,
        laterality string, image_date timestamp, contrast_used boolean, radiation_dose double, image_count bigint,
        ai_confidence_score double, critical_finding boolean, findings string, report_status string,
        report_datetime timestamp""",
    "imaging_slices": "slice_id bigint, image_id bigint, height int, width int, pixels array<int>, mask array<int>",
    "prescriptions": """
        prescription_id string, patient_id string, admission_id string, doctor_id string, hospital_id string,
        medication_name string, generic_name string, drug_class string, dosage string, route string, frequency string,
        start_date string, end_date string, days_supply bigint, controlled_substance boolean,
        prescription_status string""",
    "procedures": """
        procedure_id string, patient_id string, doctor_id string, hospital_id string, cpt_code string,
        procedure_name string, procedure_category string, procedure_date string, duration_minutes bigint,
        outcome string, complication_flag boolean, facility_fee double, physician_fee double""",
    "wearable_data": """
        device_id string, timestamp string, patient_id string, device_type string, steps bigint,
        calories_burned bigint, heart_rate bigint, sleep_hours double, spo2 double, blood_glucose double""",
    "access_log": """
        audit_id string, accessed_at timestamp, user_id string, action string, patient_ref string, query string""",
}


def key_column(table: str) -> str:
    """Return the name of the table's key column."""
    return SCHEMAS[table].split()[0]
