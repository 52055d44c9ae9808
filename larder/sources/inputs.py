"""Read input tables from `<data_dir>/<name>.parquet` and create small local DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from larder.schemas import TABLE_SCHEMAS

BATCH_SIZE_SETTING = "spark.larder.stream.maxBytesPerTrigger"
DEFAULT_BATCH_SIZE = 512 << 30


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, including files added later."""
    # The braces make the path a glob pattern; the streaming source otherwise rejects a single file.
    glob_pattern = input_path(data_dir, "{" + name + "}")
    return stream_reader(spark, TABLE_SCHEMAS[name]).parquet(glob_pattern)


def stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in size-limited micro-batches.

    It accepts files of any age; by default Spark skips files over a week older than the newest.
    """
    batch_size = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_SIZE))
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=batch_size, maxFileAge="36500d")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, e.g. for a model's centroids."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)
