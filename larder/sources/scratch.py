"""Working space in the folder that the cluster shares, `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from larder.sources.files import Folder


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs its tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return a job's output directory: `out_dir` if given, otherwise a unique scratch path."""
    return out_dir or f"{get_scratch_root(spark)}/larder-{uuid4().hex}"


def create_temp_path(spark: SparkSession) -> str:
    """Return an unused scratch path whose contents are deleted on application exit."""
    scratch_dir = Folder(spark, get_scratch_root(spark))
    return scratch_dir.path(f"{scratch_dir.reserve_until_exit('larder-interim')}/files")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and store the result until the application exits.

    The result is plain Parquet, so it survives executor loss and supports column pruning.
    """
    path = create_temp_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
