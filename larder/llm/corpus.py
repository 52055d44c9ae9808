"""Corpus table readers, and the join key that links results back to their source rows.

| table | columns used |
|---|---|
| documents | doc_id bigint, text string, lang string, n_chars bigint |
| labels | doc_id bigint, toxic int |
| benchmark | item_id, text string |
| embeddings | vec_id bigint, embedding array<float> |
| conversations | conv_id, turn, role string, text string |
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.inputs import input_path

MAX_BROADCAST_ROWS = 200_000
KEY_TYPE = "struct<unnamed: boolean, id: bigint, content: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table `name` from `data_dir`."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    Text processing is expensive, so input that fits in one split is repartitioned across all cores.
    """
    documents = read_table(spark, data_dir, "documents")
    size_bytes = documents._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if size_bytes > spark._jconf.filesMaxPartitionBytes():
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def row_key(df: DataFrame, id_col: str = "doc_id", content: str = "text") -> Column:
    """Build a composite key that distinguishes rows even if their IDs are null or duplicated.

    Only rows with the same ID and content share a key. Keys sort by their `id` field, nulls last.
    """
    row_id = df[id_col]
    return F.struct(row_id.isNull(), row_id, F.xxhash64(df[content])).cast(KEY_TYPE)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows; otherwise joins will shuffle it.

    Assumes fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def filter_by_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep documents whose row key is (`how="semi"`) or is not (`"anti"`) in `keys.key`."""
    keys = broadcast_if_small(keys.select("key"))
    return documents.join(keys, row_key(documents) == keys["key"], how)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and update `n_chars`, if present, with the new length."""
    updated_df = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated_df
    length = F.coalesce(
        F.length("text").cast(documents.schema["n_chars"].dataType), "n_chars"
    )
    return updated_df.withColumn("n_chars", length)
