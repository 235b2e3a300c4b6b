"""Privacy policy: patient identifier fields, role-based access control and the record retention period."""

from dataclasses import dataclass

# Seven years. Applies to clinical, financial and audit records.
RETENTION_DAYS = 2555

# Identifier fields, grouped by de-identification action.
PSEUDONYMIZED_FIELDS = ("first_name", "last_name", "account_number")
REMOVED_FIELDS = (
    "ssn",
    "phone",
    "email",
    "address",
    "medical_record_number",
    "health_plan_id",
    "certificate_license",
    "vehicle_id",
    "device_serial",
    "web_url",
    "ip_address",
    "biometric_id",
    "photo",
)
STRICT_REMOVED_FIELDS = ("address_city", "ssn_hash", "phone_hash", "email_hash")

# The fields that an erasure request overwrites.
ERASABLE_FIELDS = (
    "first_name",
    "last_name",
    "dob",
    "phone_hash",
    "email_hash",
    "address_city",
    "address_zip",
)


@dataclass(frozen=True)
class Role:
    """Read permissions. ``tables=None`` allows all tables; ``patient_fields`` is the minimum necessary patient data."""

    tables: tuple[str, ...] | None
    sees_identifiers: bool = False
    patient_fields: tuple[str, ...] | None = None

    def may_read(self, table: str) -> bool:
        return self.tables is None or table in self.tables


# Read permissions by role.
ROLES = {
    "physician": Role(
        (
            "patients",
            "admissions",
            "diagnoses",
            "lab_results",
            "prescriptions",
            "clinical_notes",
            "imaging_records",
        ),
        sees_identifiers=True,
    ),
    "nurse": Role(
        (
            "patients",
            "admissions",
            "lab_results",
            "prescriptions",
            "bed_utilization",
            "icu_vitals",
        ),
        sees_identifiers=True,
    ),
    "billing_staff": Role(
        ("patients", "billing", "insurance_claims"),
        sees_identifiers=True,
        patient_fields=(
            "patient_id",
            "first_name",
            "last_name",
            "dob",
            "insurance_provider",
        ),
    ),
    "analyst": Role(
        (
            "patients",
            "admissions",
            "diagnoses",
            "lab_results",
            "procedures",
            "appointments",
            "emergency_visits",
            "billing",
            "insurance_claims",
        )
    ),
    "researcher": Role(
        (
            "patients",
            "admissions",
            "diagnoses",
            "lab_results",
            "procedures",
            "prescriptions",
        )
    ),
    "data_engineer": Role(None),
    "executive": Role(
        (
            "billing",
            "insurance_claims",
            "patient_feedback",
            "staff_schedule",
            "bed_utilization",
        )
    ),
}


def find_role(name: str) -> Role:
    if name not in ROLES:
        raise PermissionError(f"There is no role {name}")
    return ROLES[name]
