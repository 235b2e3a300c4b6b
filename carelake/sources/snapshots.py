"""Parquet tables with atomic, snapshot-based updates, so readers never see a partial write.

Plain Parquet has no MERGE. An update therefore writes its rows to a new directory, and then publishes a small
JSON manifest of the directories that now make up the table. A job that fails before that leaves the table unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.sources import files
from carelake.sources.tables import rebalanced, write_table

# Replaced directories are retained for this many further updates, so that in-flight readers can finish.
GRACE_UPDATES = 20

# A ``MergedTable`` is compacted whenever this many updates have been appended to it.
MERGE_EVERY = 16


class SnapshotTable:
    """A single-writer table partitioned by a numeric, date or boolean column.

    It consists of slices, each holding the rows that one update wrote to one partition.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._last_used: dict[files.OwnedFolder, int] = {}
        self._snapshot = files.read_latest_json(spark, f"{path}/_snapshots") or {
            "number": 0,
            "slices": [],
            "batch": None,
        }

    @property
    def exists(self) -> bool:
        return self._snapshot["number"] > 0

    @property
    def next_update(self) -> int:
        return self._snapshot["number"] + 1

    def has_applied(self, batch: int) -> bool:
        """Return whether this batch or a later one is already committed, so that a replay can be skipped."""
        return self._snapshot["batch"] is not None and batch <= self._snapshot["batch"]

    def slices(self, partition: str | None = None) -> list[str]:
        """List the slices in the current snapshot, optionally filtered to one partition value."""
        return [
            name
            for name in self._snapshot["slices"]
            if partition in (None, name.rpartition("=")[2])
        ]

    def read(self, slices: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given slices."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self._scan(self.slices() if slices is None else slices).drop("update")

    def commit(
        self, rows: DataFrame, replacing: Sequence[str] = (), batch: int | None = None
    ) -> None:
        """Atomically add rows and drop the slices that they replace."""
        update_id = self.next_update
        folder = files.OwnedFolder(self.spark, self.path, f"update={update_id}-")
        write_table(
            rows,
            folder.path,
            partition_by=[self.partition_by],
            mode="errorifexists",
            rebalance=False,
        )
        new_slices = [
            f"{folder.name}/{name}"
            for name in files.list_names(self.spark, folder.path)
        ]
        snapshot = {
            "number": update_id,
            "slices": sorted(set(self.slices()) - set(replacing)) + new_slices,
            "batch": self._snapshot["batch"] if batch is None else batch,
            "schema": rows.schema.jsonValue(),
        }
        files.publish_json(
            self.spark, f"{self.path}/_snapshots", f"{update_id:012d}.json", snapshot
        )
        self._snapshot = snapshot
        self._last_used[folder] = update_id
        self._remove_own_replaced_folders()

    def _scan(self, slices: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._snapshot["schema"]).add("update", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in slices)).select(
            schema.names
        )

    def _remove_own_replaced_folders(self) -> None:
        update_id = self._snapshot["number"]
        active_folders = {name.partition("/")[0] for name in self.slices()}
        for folder, last_used in list(self._last_used.items()):
            if folder.name in active_folders:
                self._last_used[folder] = update_id
            elif update_id - last_used > GRACE_UPDATES:
                folder.remove()
                del self._last_used[folder]


class MergedTable(SnapshotTable):
    """A keyed merge-on-read table.

    Updates only append rows, and readers call ``merge`` to get one row per key. ``merge`` must accept its own
    output as input. Periodic compaction merges and rewrites the whole table, which limits the number of slices.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, partition_by)
        self.merge = merge

    def current(self) -> DataFrame:
        """Return the merged view of the table, with one row per key."""
        return (
            self.merge(self.read())
            if len(set(map(_parse_update_id, self.slices()))) > 1
            else self.read()
        )

    def upsert(self, updates_df: DataFrame, batch: int | None = None) -> None:
        """Insert new keys and update existing ones. ``updates_df`` must have one row per key."""
        if len(set(map(_parse_update_id, self.slices()))) > MERGE_EVERY:
            self.compact()
        self.commit(rebalanced(updates_df, [self.partition_by]), batch=batch)

    def compact(self) -> None:
        """Rewrite the table with one row per key."""
        self.commit(rebalanced(self.current(), [self.partition_by]), self.slices())


def _parse_update_id(slice_name: str) -> int:
    return int(slice_name.removeprefix("update=").partition("-")[0])
