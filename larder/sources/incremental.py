"""Tables that support small incremental writes, avoiding the cost of a full rewrite."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.functions.names import quoted
from larder.sources.tables import ParquetTable

_DAY_COLUMN = "stored_day"


class AppendTable(ParquetTable):
    """An initially empty, fixed-schema table in which each write adds a directory.

    If the date expression `day` is given, writes are partitioned by it, so individual days can be
    read, overwritten or dropped independently. Each partition is rebalanced into as few files as
    its size allows and sorted by `order`, so filters on those columns benefit from data skipping.

    Once a day has `max_writes` directories, the next append first compacts the small ones. A large
    directory is included only when the smaller ones add up to at least its size, which keeps write
    amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        day: Column | None = None,
        order: Sequence[str] = (),
        max_writes: int = 32,
    ):
        super().__init__(spark, root)
        self.schema = schema
        self._day = day
        self._order = order
        self._max_writes = max_writes

    def days(self) -> list[date]:
        """Return the sorted partition dates that contain rows."""
        return sorted(day for day in self._folders_by_day() if day)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `days`."""
        dir_groups = self._folders_by_day(days).values()
        return self._scan(self.schema, [name for dirs in dir_groups for name in dirs])

    def last_written(self) -> DataFrame:
        """Read the rows added by the latest write."""
        pointer = self.pointer
        write_dir = pointer.properties.get("last_write")
        added_dirs = [
            name for name in pointer.folders if name.split("/")[0] == write_dir
        ]
        return self._scan(self.schema, added_dirs)

    def append(self, rows: DataFrame, **properties) -> None:
        """Append `rows`, committing them atomically with `properties`."""
        groups_to_compact = [
            dirs
            for dirs in self._folders_by_day().values()
            if len(dirs) >= self._max_writes
        ]
        self._merge_folders(
            [name for dirs in groups_to_compact for name in self._smallest(dirs)]
        )
        self.rewrite([], rows, **properties)

    def rewrite(
        self, days: Collection[date | None], rows: DataFrame, **properties
    ) -> None:
        """Atomically drop the partitions for `days` and add `rows`."""
        base_pointer = self.pointer
        retained_dirs = [
            name
            for name in base_pointer.folders
            if _parse_partition_date(name) not in days
        ]
        self._commit(base_pointer, rows, retained_dirs, properties)

    def compact(self) -> None:
        """Compact each day into a single directory without changing the table's contents."""
        dir_groups = self._folders_by_day().values()
        self._merge_folders(
            [name for dirs in dir_groups if len(dirs) > 1 for name in dirs]
        )

    def _smallest(self, dirs: list[str]) -> list[str]:
        """Select the two smallest directories, then each next one no larger than the running total."""
        selected_dirs, total_size = [], 0
        for size, name in sorted((self.folder.size(name), name) for name in dirs):
            if len(selected_dirs) >= 2 and size > total_size:
                break
            selected_dirs.append(name)
            total_size += size
        return selected_dirs

    def _merge_folders(self, dirs: list[str]) -> None:
        if dirs:
            base_pointer = self.pointer
            retained_dirs = [name for name in base_pointer.folders if name not in dirs]
            self._commit(
                base_pointer,
                self._combined(self._scan(self.schema, dirs)),
                retained_dirs,
                {},
            )

    def _combined(self, rows: DataFrame) -> DataFrame:
        """Return the rows to write when compacting several directories into one."""
        return rows

    def _folders_by_day(
        self, days: Collection[date] | None = None
    ) -> dict[date | None, list[str]]:
        dirs_by_day = defaultdict(list)
        for name in self.pointer.folders:
            if days is None or _parse_partition_date(name) in days:
                dirs_by_day[_parse_partition_date(name)].append(name)
        return dirs_by_day

    def _write(self, rows: DataFrame, path: str) -> None:
        # Enforce the schema: files with mismatched types would make the whole table unreadable.
        struct_type = StructType.fromDDL(self.schema)
        rows = rows.select(*map(quoted, struct_type.names)).to(struct_type)
        if self._day is None:
            rows.write.parquet(path)
        else:
            rebalanced_df = rows.withColumn(_DAY_COLUMN, self._day).hint(
                "rebalance", _DAY_COLUMN
            )
            sorted_df = rebalanced_df.sortWithinPartitions(_DAY_COLUMN, *self._order)
            sorted_df.write.partitionBy(_DAY_COLUMN).parquet(path)

    def _folders_of(self, write_dir: str) -> list[str]:
        if self._day is None:
            return [write_dir]
        return [
            f"{write_dir}/{day}"
            for day in self.folder.children(write_dir, f"{_DAY_COLUMN}=")
        ]


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, updated by upserts.

    `merge` reduces rows to one per key, for example by keeping the latest or by summing them.
    An upsert writes only the incoming rows. They are merged with existing rows on read, and
    permanently during compaction. All rows for a key must be in the same day partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        day: Column | None = None,
        order: Sequence[str] = (),
        max_writes: int = 32,
    ):
        super().__init__(spark, root, schema, day, order, max_writes)
        self._merge = merge

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read merged rows from the whole table, or only from the partitions for `days`."""
        merged_dirs, unmerged_dirs = [], []
        for dirs in self._folders_by_day(days).values():
            (merged_dirs if len(dirs) == 1 else unmerged_dirs).extend(dirs)
        merged_df = self._scan(self.schema, merged_dirs)
        if not unmerged_dirs:
            return merged_df
        return merged_df.unionByName(
            self._merge(self._scan(self.schema, unmerged_dirs))
        )

    def read_unmerged(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows as written, for callers that filter out most keys before merging."""
        return super().read(days)

    def upsert(self, rows: DataFrame, **properties) -> None:
        """Upsert `rows`, which must contain at most one row per key."""
        self.append(rows, **properties, has_upserts=True)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows)


def _parse_partition_date(dir_name: str) -> date | None:
    day = dir_name.partition(f"{_DAY_COLUMN}=")[2]
    return date.fromisoformat(day) if day else None
