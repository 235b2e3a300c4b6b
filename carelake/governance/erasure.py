"""Processing of GDPR erasure requests for patient identifiers."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from carelake.functions.numeric import all_of, is_true
from carelake.functions.privacy import ERASED
from carelake.governance.audit import AuditLog
from carelake.governance.policy import ERASABLE_FIELDS
from carelake.sources import files
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import read_raw, write_table
from carelake.sources.workspace import (
    output_folder,
    create_small_dataframe,
    materialise,
)

log = logging.getLogger(__name__)

# Target bucket size, measured as uncompressed text. Each erasure request rewrites one bucket.
BUCKET_BYTES = 32 * 1024 * 1024


def _estimate_bucket_count(patients: DataFrame) -> int:
    total_bytes = (
        patients.agg(F.sum(octet_length(concat_ws(",", *patients.columns)))).first()[0]
        or 0
    )
    return 1 + total_bytes // BUCKET_BYTES


def _erased_values() -> dict:
    return {**dict.fromkeys(ERASABLE_FIELDS, ERASED), "gdpr_erasure_flag": True}


def erase_patient_identifiers(patients: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Overwrite the identifying fields of the requested patients. Rows are retained for the clinical record."""
    flagged_df = patients.join(
        requests_df.select("patient_id", lit(True).alias("requested")),
        "patient_id",
        "left",
    )
    replacements = {
        name: when(col("requested"), value).otherwise(col(name))
        for name, value in _erased_values().items()
    }
    return flagged_df.withColumns(replacements).drop("requested")


class PatientStore:
    """A patient table hash-partitioned by ID, so an erasure rewrites only the bucket containing the patient.

    No version history is kept: rewriting a bucket removes the erased values from storage. Updated buckets are
    fully written to a staging path first, and a journal lets the next run complete an interrupted swap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._pending = f"{path}_pending"
        self._journal = f"{path}_journal"
        self._state = files.read_latest_json(spark, self._journal)
        if self._state and self._state["swapping"]:
            self._swap_in_pending()

    def admit(self, source_df: DataFrame, buckets: int | None = None) -> None:
        """Insert patients not already stored. A new store uses ``buckets``, or a count estimated from data size."""
        if self._state is None:
            self._note(
                buckets=buckets or _estimate_bucket_count(source_df), swapping=False
            )
        if files.exists(self.spark, self.path):
            source_df = source_df.join(self.read(), "patient_id", "left_anti")
        bucket = pmod(xxhash64("patient_id"), lit(self._state["buckets"])).cast("int")
        write_table(
            source_df.withColumn("bucket", bucket),
            self.path,
            partition_by=["bucket"],
            mode="append",
        )

    def read(self) -> DataFrame:
        return self._scan(self.path)

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMAS['patients']}, bucket int").parquet(
            path
        )

    def _note(self, **updates: int | bool) -> None:
        self._state = (self._state or {}) | updates
        files.publish_timestamped_json(self.spark, self._journal, self._state)

    def _swap_in_pending(self) -> None:
        pending_df = self._scan(self._pending)
        write_table(
            pending_df,
            self.path,
            partition_by=["bucket"],
            keep_other_partitions=True,
            rebalance=False,
        )
        self._note(swapping=False)
        write_table(
            create_small_dataframe(self.spark, [], pending_df.schema), self._pending
        )

    def carry_out(
        self,
        requests_df: DataFrame,
        audit_log: AuditLog,
        reason: str = "erasure request",
    ) -> None:
        """Apply erasure requests and log each patient once. Idempotent, so rerunning completes an interrupted run."""
        is_erased = all_of(
            is_true(col(name) == value) for name, value in _erased_values().items()
        )
        stored_df = self.read().select("patient_id", "bucket", is_erased.alias("done"))
        request_status_df = materialise(
            requests_df.select("patient_id")
            .distinct()
            .join(stored_df, "patient_id", "left")
        )
        unmatched_count, affected_buckets = request_status_df.agg(
            count_if(col("bucket").isNull()),
            collect_set(when(~col("done"), col("bucket"))),
        ).first()
        if unmatched_count:
            log.warning(
                "%d erasure requests name unknown patients; nothing is changed for them",
                unmatched_count,
            )

        matched_df = request_status_df.filter(col("bucket").isNotNull())
        if affected_buckets:
            updated_df = erase_patient_identifiers(
                self.read().filter(col("bucket").isin(affected_buckets)), matched_df
            )
            write_table(updated_df, self._pending, partition_by=["bucket"])
            self._note(swapping=True)
            self._swap_in_pending()

        events_df = matched_df.select(
            col("patient_id").alias("patient_ref"),
            lit("privacy_officer").alias("user_role"),
        )
        if audit_log.has_records:
            events_df = events_df.join(
                audit_log.read().filter(col("action") == "DELETE"),
                "patient_ref",
                "left_anti",
            )
        audit_log.record_job(
            events_df,
            user_id="system",
            action="DELETE",
            table="patients",
            reason=reason,
        )


def patient_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    patient_ids: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Erase identifiers in ``patient_store`` for ``patient_ids`` (default: all flagged patients) and return its rows.

    New patients in the source table are added to the store first. Each erasure is logged to ``job_audit``.
    """
    output_path = output_folder(spark, output_dir)
    source_df = read_raw(spark, data_dir, "patients")
    store = PatientStore(spark, f"{output_path}/patient_store")
    store.admit(source_df, buckets)
    if patient_ids is None:
        requests_df = source_df.filter("gdpr_erasure_flag")
    else:
        requests_df = create_small_dataframe(
            spark, [(patient_id,) for patient_id in patient_ids], "patient_id string"
        )
    store.carry_out(requests_df, AuditLog(spark, f"{output_path}/job_audit"))
    return store.read().select(
        "patient_id", *ERASABLE_FIELDS, "hospital_id", "gdpr_erasure_flag"
    )
