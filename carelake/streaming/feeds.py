"""Streaming sources: file-based tables and Kafka topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, shiftleft

from carelake.session import use_utc
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import find_table, read_raw

KAFKA_PREFIX = "kafka://"
KAFKA_MESSAGES_PER_BATCH = 100_000

_OFFSET_BITS = 48

# By default Spark ignores files more than a week older than the newest file, which would skip backfills.
_MAX_FILE_AGE = "100000d"


def read_file_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: str | None = None,
    max_messages: int | None = None,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream.

    Micro-batches read whole files, so ``max_messages`` becomes a file limit based on the largest existing file.
    """
    location = find_table(spark, data_dir, table)
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_messages is not None:
        rows_per_file = (
            read_raw(spark, data_dir, table, schema)
            .groupBy("_metadata.file_path")
            .count()
        )
        max_rows_per_file = rows_per_file.agg(F.max("count")).first()[0] or 1
        reader = reader.option(
            "maxFilesPerTrigger", max(1, max_messages // max_rows_per_file)
        )
    stream_df = location.load(spark, reader, schema or SCHEMAS[table])
    if location.leaves_cores_idle(spark):
        return stream_df.repartition(
            spark.sparkContext.defaultParallelism, stream_df.columns[0]
        )
    return stream_df


def kafka_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the stored message schema, deriving ``event_id`` from the partition and offset."""
    return records.select(
        (shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")).alias(
            "event_id"
        ),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("broker_time"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
    )


def kafka_options(source: str, max_messages: int | None = None) -> dict[str, str]:
    """Build Kafka reader options from a ``kafka://host:port[,host:port]/topic`` URL."""
    servers, _, topic = source.removeprefix(KAFKA_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected {KAFKA_PREFIX}host:port/topic, not {source}")
    rate_limit = {"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **rate_limit,
    }


def open_feed(
    spark: SparkSession,
    source: str,
    table: str,
    schema: str | None = None,
    max_messages: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a table as a stream, from a data directory or from a Kafka topic of JSON records.

    Kafka requires the ``spark-sql-kafka`` package. Monitor messages are returned undecoded, as they are stored.
    With ``whole_backlog``, ``max_messages`` is ignored and every micro-batch reads all available data.
    """
    if not source.startswith(KAFKA_PREFIX):
        return read_file_stream(
            spark, source, table, schema, None if whole_backlog else max_messages
        )
    use_utc(spark)
    max_messages = None if whole_backlog else max_messages or KAFKA_MESSAGES_PER_BATCH
    messages = kafka_messages(
        spark.readStream.load(format="kafka", **kafka_options(source, max_messages))
    )
    if table == "icu_vitals":
        return messages
    return messages.select(
        inline(array(from_json("payload", schema or SCHEMAS[table])))
    )
