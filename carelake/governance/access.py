"""Role-based access control for tables and columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from carelake.governance.audit import AuditLog
from carelake.governance.deidentification import deidentify
from carelake.governance.keys import Pseudonymizer
from carelake.governance.policy import ROLES, find_role
from carelake.sources.tables import read_table
from carelake.sources.workspace import output_folder, create_small_dataframe

log = logging.getLogger(__name__)

EXTRACT_FIELDS = "patient_id first_name last_name dob birth_year address_zip gender insurance_provider".split()


def apply_role_access(
    df: DataFrame, table: str, role: str, pseudonymizer: Pseudonymizer
) -> DataFrame:
    """Apply a role's access policy to a table. Raises ``PermissionError`` for unknown or unauthorized roles."""
    permissions = find_role(role)
    if not permissions.may_read(table):
        raise PermissionError(f"The role {role} may not read {table}")
    if not permissions.sees_identifiers:
        return deidentify(df, pseudonymizer)
    return (
        df.select(*permissions.patient_fields)
        if table == "patients" and permissions.patient_fields
        else df
    )


def _audit_reads(
    spark: SparkSession,
    output_dir: str | None,
    table: str,
    roles: Sequence[str],
    user_id: str,
) -> None:
    events_df = create_small_dataframe(
        spark, [(role, None) for role in roles], "user_role string, patient_ref string"
    )
    audit_log = AuditLog(spark, f"{output_folder(spark, output_dir)}/job_audit")
    audit_log.record_job(
        events_df, user_id=user_id, action="READ", table=table, reason="role extract"
    )


def table_for_role(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "patients",
    role: str = "analyst",
    user_id: str = "system",
    key: str | None = None,
) -> DataFrame:
    """Read a table with the role's access policy applied, and log the read to ``job_audit``."""
    authorized_df = apply_role_access(
        read_table(spark, data_dir, table), table, role, Pseudonymizer(spark, key)
    )
    _audit_reads(spark, output_dir, table, [role], user_id)
    return authorized_df


def role_based_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    user_id: str = "system",
    key: str | None = None,
) -> DataFrame:
    """Return one row per patient and authorized role, with restricted fields null. Logs reads to ``job_audit``."""
    source_df = read_table(spark, data_dir, "patients")
    patients_df = source_df.select(
        *(name for name in EXTRACT_FIELDS if name in source_df.columns)
    )
    authorized_roles = [
        name for name, permissions in ROLES.items() if permissions.may_read("patients")
    ]
    log.info(
        "Roles that may not read patients: %s",
        ", ".join(name for name in ROLES if name not in authorized_roles),
    )
    # Keep original and de-identified values in one row so all roles share one scan and one pseudonymization pass.
    combined_df = deidentify(
        patients_df.withColumn("clear", struct("*")), Pseudonymizer(spark, key)
    )
    combined_df = combined_df.withColumnRenamed("zip_3", "address_zip")

    def build_role_struct(role: str) -> Column:
        permissions = ROLES[role]
        visible_cols = {name: col(name) for name in combined_df.columns}
        if permissions.sees_identifiers:
            visible_cols = {
                name: col("clear")[name]
                for name in permissions.patient_fields or patients_df.columns
            }
        fields = (
            visible_cols.get(name, lit(None)).alias(name) for name in EXTRACT_FIELDS
        )
        return struct(lit(role).alias("user_role"), *fields)

    _audit_reads(spark, output_dir, "patients", authorized_roles, user_id)
    return combined_df.select(inline(array(*map(build_role_struct, authorized_roles))))
