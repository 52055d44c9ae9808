"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from larder.llm.kernels.batches import release_freed_memory
from larder.sources.files import Folder
from larder.sources.scratch import create_temp_path, get_scratch_root

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 << 20
_JVM_DIAGNOSTIC_MBEAN = "com.sun.management:type=DiagnosticCommand"

# Rows can be megabytes in size, so check page size from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to a few megabytes for jobs run within the context.

    The default limit is 64 MB, and several copies of each batch are held off-heap.
    """
    return _temporary_conf(spark, _ARROW_BATCH_BYTES_KEY, str(_ARROW_BATCH_BYTES))


def release_session_memory(spark: SparkSession) -> None:
    """Release freed memory in the driver's Python process and JVM to the operating system.

    The JVM retains each thread's peak off-heap allocation, which adds up to hundreds of megabytes
    over many jobs. Trimming is skipped on JVMs that don't support the diagnostic command.
    """
    release_freed_memory()
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0], invoke_args[1] = (
        jvm.javax.management.ObjectName(_JVM_DIAGNOSTIC_MBEAN),
        "systemTrimNativeHeap",
    )
    # Use reflection because Py4J can't resolve methods that are public only through an interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to the new directory `path` and read them back.

    Shuffle files and memory used by the write are released afterwards.
    """
    spark = rows.sparkSession
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_KEY, "true"), limit_arrow_batch_size(
        spark
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    release_session_memory(spark)
    return spark.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise `rows` to a table that is retained until the application ends."""
    return write_table(rows, create_temp_path(rows.sparkSession))


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise `rows` to a table that is deleted when the context exits."""
    scratch_dir = Folder(rows.sparkSession, get_scratch_root(rows.sparkSession))
    name = scratch_dir.reserve("larder-interim")
    try:
        yield write_table(rows, scratch_dir.path(name))
    finally:
        scratch_dir.discard(name)
