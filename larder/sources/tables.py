"""Parquet tables with atomic overwrites.

`mode("overwrite")` deletes the old rows before the new ones exist, so a failed write loses the
table. Here each write goes to a new folder and is committed by a versioned pointer file listing
the folders that make up the table. Readers use the latest version and never see an uncommitted
write. Concurrent writers are not supported.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from typing import Protocol
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.sources.files import Folder
from larder.sources.inputs import create_local_df

_REVISION = "change_revision"
_DELETES = "change_deletes"


class Table(Protocol):
    """Interface for the tables that a workflow step reads and writes."""

    def read(self) -> DataFrame: ...

    def replace(self, rows: DataFrame) -> None: ...


class ExternalTable:
    """A read-only, externally managed Parquet table whose schema is inferred from its files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        raise PermissionError(
            f"{self.path} lies outside the warehouse and is only read"
        )


@dataclass(frozen=True)
class CommitPointer:
    """Table metadata as of commit `number`. Writers may add custom `properties`."""

    number: int = 0
    schema: str = ""
    folders: Sequence[str] = ()
    properties: dict = field(default_factory=dict)


class ParquetTable:
    """A table under `root` whose data and schema are overwritten atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        latest_file = self.folder.last_child("_pointers")
        self._pointer = (
            self._load(f"_pointers/{latest_file}") if latest_file else CommitPointer()
        )

    @property
    def pointer(self) -> CommitPointer:
        """The latest commit pointer, including commits made by other writers."""
        while self.folder.exists(next_file := _pointer_file(self._pointer.number + 1)):
            self._pointer = self._load(next_file)
        return self._pointer

    def exists(self) -> bool:
        return self.pointer.number > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.folder.root}")
        if self._pointer.properties.get("has_upserts"):
            raise TypeError(
                f"the rows in {self.folder.root} must be merged by their own class"
            )
        return self._scan(self._pointer.schema, self._pointer.folders)

    def replace(self, rows: DataFrame, **properties) -> None:
        """Overwrite the table with `rows`. A failed write leaves the table unchanged."""
        self._commit(self.pointer, rows, kept=[], properties=properties)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, safe to delete once no reader needs them."""
        write_dirs = self.folder.children(".", "rows-")
        all_folders = {
            name for write_dir in write_dirs for name in self._folders_of(write_dir)
        }
        return sorted(all_folders - set(self.pointer.folders))

    def _commit(
        self,
        base: CommitPointer,
        rows: DataFrame,
        kept: list[str],
        properties: dict,
        schema: str = "",
    ) -> None:
        """Write `rows`, then commit a pointer to them and to the `kept` folders from `base`."""
        write_dir = self.folder.reserve("rows")
        try:
            self._write(rows, self.folder.path(write_dir))
        except Exception:
            # Don't let a cleanup failure mask the original write error.
            with suppress(Py4JJavaError):
                self.folder.discard(write_dir)
            raise
        pointer = CommitPointer(
            base.number + 1,
            schema or rows.schema.toNullable().toDDL(),
            kept + self._folders_of(write_dir),
            {**base.properties, **properties, "last_write": write_dir},
        )
        self.folder.create_json(_pointer_file(pointer.number), asdict(pointer))
        self._pointer = pointer

    def _load(self, name: str) -> CommitPointer:
        return CommitPointer(**self.folder.read_json(name))

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _folders_of(self, write_dir: str) -> list[str]:
        """Return the data folders produced by a single write."""
        return [write_dir]

    def _scan(self, schema: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, folders))


class BucketedTable(ParquetTable):
    """A table hash-bucketed by its `id` column.

    `segments` is the Spark bucket count; tables with equal counts join on `id` without a shuffle.
    It defaults to the existing count, or to the number of shuffle partitions for a new table.

    Updates are merge-on-read: a merge writes only a delta, which readers apply to the base data
    from the last `replace`. After `max_merges` the deltas are compacted into one, or into the base
    data if they are at least a quarter of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        segments: int | None = None,
        max_merges: int = 8,
    ):
        super().__init__(spark, root)
        self._max_merges = max_merges
        self._tasks = int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.segments = segments or self.pointer.properties.get("segments", self._tasks)

    def read(self) -> DataFrame:
        return self._read_with({})

    def read_with_segment(self) -> DataFrame:
        """Read the table with a `segment` column holding the bucket id of each row's file."""
        bucket = F.regexp_extract("_metadata.file_name", r"_([0-9]+)\.", 1)
        return self._read_with({"segment": bucket.cast("int")})

    def replace(self, rows: DataFrame, **properties) -> None:
        super().replace(
            self._spread(rows), **properties, segments=self.segments, has_upserts=False
        )

    def merge(self, changes_df: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert rows by id, deleting the ids whose change matches `delete_where`.

        `changes_df` must have at most one row per id. Only the changes are shuffled and written.
        """
        schema = self.read().schema
        self._make_room()
        base = self.pointer
        is_delete = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        delta_df = changes_df.withColumns(
            {_REVISION: F.lit(base.number), _DELETES: is_delete}
        )
        rows = self._spread(
            delta_df.to(schema.add(_REVISION, "integer").add(_DELETES, "boolean"))
        )
        self._commit(base, rows, list(base.folders), {"has_upserts": True}, base.schema)

    def _read_with(self, extra_cols: dict[str, Column]) -> DataFrame:
        if len(self.pointer.folders) < 2:
            return super().read().withColumns(extra_cols)
        base_df = self._scan(
            self._pointer.schema, self._pointer.folders[:1]
        ).withColumns(extra_cols)
        changes_df = self._latest_changes(extra_cols)
        upserts_df = changes_df.filter(~F.col(_DELETES)).drop(_REVISION, _DELETES)
        return upserts_df.unionByName(
            base_df.join(changes_df.select("id"), "id", "left_anti")
        )

    def _latest_changes(self, extra_cols: dict[str, Column]) -> DataFrame:
        schema = f"{self._pointer.schema}, {_REVISION} int, {_DELETES} boolean"
        # Use one unbucketed scan: Spark 4.1 wrongly treats a union of bucketed scans as bucketed.
        deltas_df = (
            super()._scan(schema, self._pointer.folders[1:]).withColumns(extra_cols)
        )
        is_latest = F.col(_REVISION) == F.max(_REVISION).over(Window.partitionBy("id"))
        changes_df = deltas_df.withColumn("change_is_latest", is_latest)
        return changes_df.filter("change_is_latest").drop("change_is_latest")

    def _make_room(self) -> None:
        """Rebucket if the bucket count has changed, or compact if `max_merges` is reached."""
        base = self.pointer
        base_folder, *delta_folders = base.folders
        if base.properties["segments"] != self.segments:
            self.replace(self.read())
        elif len(delta_folders) < self._max_merges:
            return
        elif 4 * sum(map(self.folder.size, delta_folders)) >= self.folder.size(
            base_folder
        ):
            self.replace(self.read())
        else:
            self._commit(
                base,
                self._spread(self._latest_changes({})),
                [base_folder],
                {},
                base.schema,
            )

    def _spread(self, rows: DataFrame) -> DataFrame:
        # Use a multiple of the bucket count so that each task still writes to a single bucket.
        return rows.repartition(
            math.ceil(self._tasks / self.segments) * self.segments, "id"
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        with self._catalog_entry() as table_name:
            writer = (
                rows.write.format("parquet").bucketBy(self.segments, "id").sortBy("id")
            )
            writer.option("path", path).saveAsTable(table_name)

    def _scan(self, schema: str, folders: Sequence[str]) -> DataFrame:
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY (id) SORTED BY (id) "
                f"INTO {self._pointer.properties['segments']} BUCKETS LOCATION :path",
                args={"path": self.folder.path(folders[0])},
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary catalog table name and drop the table on exit, keeping its files.

        Spark only supports bucketing through its catalog.
        """
        table_name = f"larder_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def save_table(rows: DataFrame, root: str) -> DataFrame:
    """Overwrite the table under `root` with `rows` and read it back."""
    table = ParquetTable(rows.sparkSession, root)
    table.replace(rows)
    return table.read()


def _pointer_file(version: int) -> str:
    return f"_pointers/{version:010d}.json"
