"""Warehouse load targets: a directory of Parquet tables or a JDBC database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.tables import store
from carelake.sources.workspace import output_folder


@dataclass(frozen=True)
class FolderWarehouse:
    path: str

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        return store(df, f"{self.path}/{table}", partition_by=partition_by)


@dataclass(frozen=True)
class JdbcWarehouse:
    """A database whose JDBC driver is on the classpath. ``options`` are passed to Spark's JDBC writer."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the input DataFrame.

        The table is truncated, not dropped, which preserves its partitions, indexes and grants in the database.
        """
        defaults = {
            "truncate": "true",
            "batchsize": "10000",
            "numPartitions": str(self.max_connections),
        }
        df.write.jdbc(self.url, table, "overwrite", {**defaults, **self.options})
        return df


def open_warehouse(
    spark: SparkSession, target: str | None, data_dir: str
) -> FolderWarehouse | JdbcWarehouse:
    """Return the warehouse for a JDBC URL or a directory. The directory must differ from ``data_dir``."""
    if target and target.startswith("jdbc:"):
        return JdbcWarehouse(target)
    return FolderWarehouse(output_folder(spark, target, apart_from=data_dir))
