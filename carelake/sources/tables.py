"""Locate tables by name in a data directory, and read and write them as Parquet, CSV or JSON Lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatch
from functools import lru_cache
from itertools import accumulate
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from carelake.functions.numeric import finite_or_null
from carelake.session import use_utc
from carelake.sources import files
from carelake.sources.schemas import SCHEMAS, key_column

# In order of preference, when a table is stored in more than one format.
FORMATS = ("parquet", "csv", "json")

# Spark's default minimum split size for a file scan task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# In CSV a null is an empty field and an empty string is "". The reader distinguishes them only if nullValue
# is non-empty, so it is set to a sentinel with Unicode noncharacters, which never occur in the data.
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "nullValue": "\ufdd0null\ufdd0",
    },
    "json": {},
}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": _TIMESTAMP_MICROS_FORMAT,
    },
    "json": {"timestampFormat": _TIMESTAMP_MICROS_FORMAT, "ignoreNullFields": False},
}


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing from the data directory."""


@dataclass(frozen=True)
class TableLocation:
    """A table's path and format. The glob ``pattern`` excludes files of other formats in the same directory."""

    path: str
    file_format: str
    pattern: str = "*"

    def stored_schema(
        self, spark: SparkSession, of_all_files: bool = False
    ) -> StructType:
        """Infer the physical schema from one file or, at higher cost, by merging the schemas of all files."""
        for file in files.iter_data_files(spark, self.path):
            if not fnmatch(basename(file.path), self.pattern):
                continue
            if not of_all_files or files.is_same_path(spark, file.path, self.path):
                return _file_schema(spark, file, self.file_format)
            # Recursive lookup disables partition discovery, so partition columns keep their declared types.
            merge_opts = {
                "mergeSchema": True,
                "recursiveFileLookup": True,
                "pathGlobFilter": self.pattern,
            }
            return spark.read.load(
                self.path,
                self.file_format,
                **READ_OPTIONS[self.file_format],
                **merge_opts,
            ).schema
        return StructType()

    def leaves_cores_idle(self, spark: SparkSession) -> bool:
        """Return whether the files are so few and small that a scan would use fewer tasks than there are cores."""
        tasks_per_file = (
            1 + file.size // _MIN_SPLIT_BYTES
            for file in files.iter_data_files(spark, self.path)
        )
        return all(
            tasks < spark.sparkContext.defaultParallelism
            for tasks in accumulate(tasks_per_file)
        )

    def load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        schema: str,
        keep_others: bool = False,
    ) -> DataFrame:
        """Load the table and conform it to the declared schema, appending undeclared columns if ``keep_others``.

        Schemas vary between feeds: missing columns are filled with null, and columns stored as another type,
        such as a date stored as a string, are cast.
        """
        use_utc(spark)
        declared = StructType.fromDDL(schema)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
        path = (
            f"{dirname(self.path)}/{{{basename(self.path)}}}"
            if isinstance(reader, DataStreamReader)
            else self.path
        )
        options = READ_OPTIONS[self.file_format] | {"pathGlobFilter": self.pattern}
        df = reader.load(
            path,
            self.file_format,
            self._reader_schema(spark, declared, keep_others),
            **options,
        )
        if df.schema == declared:
            return df
        source_columns = {name: col(name) for name in df.columns}
        conformed_columns = [
            source_columns.get(field.name, lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in declared
        ]
        extra_columns = (
            [name for name in source_columns if name not in declared.names]
            if keep_others
            else []
        )
        return df.select(*conformed_columns, *extra_columns)

    def _reader_schema(
        self, spark: SparkSession, declared: StructType, keep_others: bool
    ) -> StructType:
        """Build the read schema, using declared types where the reader supports them to allow predicate pushdown."""
        declared_fields = {field.name: field for field in declared}
        if self.file_format == "json":
            inferred_fields = (
                self.stored_schema(spark, of_all_files=True) if keep_others else []
            )
            return StructType(
                [
                    *declared,
                    *(
                        field
                        for field in inferred_fields
                        if field.name not in declared_fields
                    ),
                ]
            )
        # A CSV file whose header differs from the first fails the read, so no column is silently dropped.
        physical_schema = self.stored_schema(
            spark, of_all_files=keep_others and self.file_format == "parquet"
        )
        if self.file_format == "csv":
            # CSV schemas are applied by position, so the field order must match the header.
            return StructType(
                [declared_fields.get(field.name, field) for field in physical_schema]
            )
        physical_fields = {
            field.name: (
                StructField(field.name, TimestampType())
                if field.dataType == TimestampNTZType()
                else field
            )
            for field in physical_schema
        }
        return StructType(list((declared_fields | physical_fields).values()))


@lru_cache(maxsize=64)
def _file_schema(
    spark: SparkSession, file: files.DataFile, file_format: str
) -> StructType:
    """Infer a file's schema. This triggers a Spark job, so the result is cached while the file is unchanged."""
    return spark.read.load(file.path, file_format, **READ_OPTIONS[file_format]).schema


def find_table(spark: SparkSession, data_dir: str, table: str) -> TableLocation:
    """Locate a table, trying a ``<table>`` directory of batch files first and then ``<table>.<format>``."""
    table_path = f"{data_dir}/{table}"
    if files.is_folder(spark, table_path):
        for file_format in FORMATS:
            if files.glob_exists(spark, f"{table_path}/[^_.]*.{file_format}*"):
                return TableLocation(table_path, file_format, f"*.{file_format}*")
        if files.has_partitions(spark, table_path):
            return TableLocation(table_path, "parquet")
    for file_format in FORMATS:
        if files.exists(spark, f"{table_path}.{file_format}"):
            return TableLocation(f"{table_path}.{file_format}", file_format)
    raise MissingTableError(f"No table {table} in {data_dir}")


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    try:
        find_table(spark, data_dir, table)
    except MissingTableError:
        return False
    return True


def require_tables(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> None:
    """Check that the tables exist in the data directory, raising ``MissingTableError`` with all missing names."""
    missing = [table for table in tables if not has_table(spark, data_dir, table)]
    if missing:
        raise MissingTableError(f"Missing from {data_dir}: {', '.join(missing)}")


def read_raw(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: str | None = None,
    *,
    keep_others: bool = False,
) -> DataFrame:
    """Read raw values with the declared schema. Copy jobs set ``keep_others`` to retain undeclared columns."""
    return find_table(spark, data_dir, table).load(
        spark, spark.read, schema or SCHEMAS[table], keep_others
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, *, keep_others: bool = False
) -> DataFrame:
    """Read a table with ``read_raw`` and replace NaN and infinite values with null."""
    df = read_raw(spark, data_dir, table, keep_others=keep_others)
    double_columns = {
        name: finite_or_null(name)
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    return df.withColumns(double_columns) if double_columns else df


def read_spread(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with ``read_table`` for CPU-intensive per-row work, such as parsing or text search.

    A small table is repartitioned across all cores. A large one already has enough partitions and isn't shuffled.
    """
    df = read_table(spark, data_dir, table)
    if find_table(spark, data_dir, table).leaves_cores_idle(spark):
        return df.repartition(spark.sparkContext.defaultParallelism, key_column(table))
    return df


def deduplicate_feed(rows: DataFrame, table: str, *columns: str) -> DataFrame:
    """Select the key and the given columns, dropping exact duplicates caused by redelivery.

    Selecting only the required columns first reduces the amount of data shuffled.
    """
    return rows.select(key_column(table), *columns).distinct()


def rebalanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add a rebalance hint so that a large partition is written by many tasks and a small one by a single task."""
    return rows.hint("rebalance", *map(col, partition_by))


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    keep_other_partitions: bool = False,
    rebalance: bool = True,
) -> None:
    """Write a table as a directory of batch files.

    A partitioned table is rebalanced first; pass ``rebalance=False`` if the rows are already suitably distributed.
    ``keep_other_partitions`` enables dynamic partition overwrite, which replaces only the partitions in ``rows``.
    """
    if partition_by and rebalance:
        rows = rebalanced(rows, partition_by)
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = rows.write.options(
        partitionOverwriteMode=overwrite_mode, **WRITE_OPTIONS[file_format]
    )
    writer.save(path, file_format, mode, list(partition_by) or None)


def store(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table and read it back, so that downstream steps don't recompute the rows."""
    write_table(rows, path, file_format, partition_by=partition_by)
    return rows.sparkSession.read.load(
        path, file_format, rows.schema, **READ_OPTIONS[file_format]
    ).select(rows.columns)
