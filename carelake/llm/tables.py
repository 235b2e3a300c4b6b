"""Schemas and helpers for reading and sampling corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from carelake.settings import SEED
from carelake.sources.tables import find_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SAMPLE_HASH_RANGE = 2**52


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning it if it is too small to use all cores."""
    location = find_table(spark, data_dir, table)
    df = location.load(spark, spark.read, SCHEMAS[table])
    if location.leaves_cores_idle(spark):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def total_text_bytes(df: DataFrame) -> int:
    """Return the total text size in UTF-8 bytes, used to size buckets and decide what can be broadcast."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def _draw(seed: int) -> Column:
    return (
        pmod(xxhash64("doc_id", lit(seed)), lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
    )


def is_sampled(df: DataFrame, target_rows: int, seed: int = SEED) -> Column:
    """Return a predicate that samples about ``target_rows`` rows by ``doc_id`` hash, regardless of partitioning."""
    return _draw(seed) < target_rows / max(df.count(), 1)


def sample_documents(df: DataFrame, max_rows: int, seed: int = SEED) -> DataFrame:
    """Sample up to ``max_rows`` rows. The final task receives about twice that many, regardless of table size."""
    return (
        df.filter(is_sampled(df, 2 * max_rows, seed))
        .orderBy(_draw(seed))
        .limit(max_rows)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
