"""Exactly-once streaming sinks that stay idempotent when a micro-batch is replayed after a failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, date_format, date_trunc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from carelake.operators.joins import join_on_keys
from carelake.sources import files
from carelake.sources.snapshots import MergedTable
from carelake.sources.tables import write_table
from carelake.sources.workspace import (
    broadcast_if_small,
    create_small_dataframe,
    materialise,
)

PERIODS = ("year", "quarter", "month", "week", "day")

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamOutput:
    """An output table maintained by a streaming query.

    When ``live``, the query triggers every ``refresh_seconds`` until stopped. Otherwise it processes the available
    data and terminates. Both modes resume from the checkpoint in ``folder``.

    Partition paths can't distinguish an empty string from null, so the ``partition_by`` columns are also copied
    into the data files.
    """

    folder: str
    name: str
    refresh_seconds: int
    live: bool = False
    partition_by: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table doesn't exist yet."""
        if not files.exists(spark, self.path):
            return create_small_dataframe(spark, [], schema)
        copies = {name: f"{name}_exact" for name in self.partition_by}
        file_schema = StructType(
            [
                *schema,
                *(
                    StructField(col, schema[name].dataType)
                    for name, col in copies.items()
                ),
            ]
        )
        df = spark.read.schema(file_schema).parquet(self.path)
        return df.select(
            *(F.col(copies.get(name, name)).alias(name) for name in schema.names)
        )

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append rows as Parquet. The file sink's metadata log hides files from uncommitted batches."""
        writer = self._writer(self._with_exact_copies(df))
        return writer.start(
            self.path, "parquet", "append", list(self.partition_by) or None
        )

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        return self._writer(df).foreachBatch(process_batch).start()

    def append_new(
        self, df: DataFrame, key: Sequence[str], time_col: str, period: str
    ) -> StreamingQuery:
        """Deduplicate on ``key`` and append only the rows that aren't already in the table.

        Stateful deduplication needs either a watermark, which drops late rows, or unbounded state, so each batch
        is anti-joined against the table instead. Duplicates share the same ``time_col`` value, and the table is
        subpartitioned by ``period`` of that column, so only the periods present in the batch are listed and read.
        """
        if period not in PERIODS:
            raise ValueError(f"The period must be one of {', '.join(PERIODS)}")
        layout_dir = f"{self.folder}/_layout/{self.name}"
        if files.read_latest_json(df.sparkSession, layout_dir) is None:
            files.publish_timestamped_json(
                df.sparkSession, layout_dir, {"period": period}
            )
        period = files.read_latest_json(df.sparkSession, layout_dir)["period"]
        period_start = date_trunc(period, F.col(time_col).try_cast("timestamp"))
        event_period = coalesce(date_format(period_start, "yyyy-MM-dd"), lit("undated"))

        def drop_existing_keys(events: DataFrame) -> DataFrame:
            spark = events.sparkSession
            periods = events.agg(collect_set("event_period")).first()[0]
            partition_glob = f"{self.path}/{'*=*/' * len(self.partition_by)}event_period={{{','.join(periods)}}}"
            if not periods or not files.glob_exists(spark, partition_glob):
                return events
            min_time, max_time = (
                events.agg(agg_fn(time_col)).scalar() for agg_fn in (F.min, F.max)
            )
            existing_df = (
                spark.read.schema(events.schema)
                .option("basePath", self.path)
                .parquet(partition_glob)
            )
            candidates_df = existing_df.filter(
                F.col(time_col).between(min_time, max_time) | F.col(time_col).isNull()
            )
            # Semi-join on the batch's keys first so that the much larger table is scanned but not shuffled.
            duplicates_df = join_on_keys(
                candidates_df, broadcast_if_small(events.select(*key)), "left_semi"
            )
            return join_on_keys(events, duplicates_df.select(*key), "left_anti")

        def write_batch(batch_df: DataFrame, _: int) -> None:
            events = batch_df.dropDuplicates(list(key)).withColumn(
                "event_period", event_period
            )
            if files.exists(batch_df.sparkSession, self.path):
                events = drop_existing_keys(materialise(events))
            partition_cols = [*self.partition_by, "event_period"]
            write_table(
                self._with_exact_copies(events),
                self.path,
                partition_by=partition_cols,
                mode="append",
            )

        return self.for_each_batch(df, write_batch)

    def accumulate(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        table: MergedTable,
    ) -> StreamingQuery:
        """Aggregate each micro-batch and upsert the result into ``table``.

        The table is the only state, so no state accumulates on the executors and late rows are always counted.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.has_applied(batch_id):
                table.upsert(aggregate(batch_df), batch_id)

        return self.for_each_batch(df, upsert_batch)

    def _with_exact_copies(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*", *(F.col(name).alias(f"{name}_exact") for name in self.partition_by)
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": f"{self.refresh_seconds} seconds"}
            if self.live
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", f"{self.folder}/_progress/{self.name}"
        ).trigger(**trigger)


def run_streaming_queries(*query_factories: Callable[[], StreamingQuery]) -> None:
    """Start the queries and wait for all to terminate. On the first failure, stop the others and raise the error."""
    queries: list[StreamingQuery] = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
