"""Tests for merging samples by series and timestamp with bounded partition sizes."""

from pyspark.sql import functions as F

from larder.operators.merging import aggregate_by_key
from larder.operators.sample_store import DeduplicatedSampleStore
from larder.schemas import ALL_LABELS
from tests.support import assert_same_rows, final_plan, to_tuples


def test_merge_partition_size_stays_bounded_as_store_grows(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "1")
    label_columns = [F.lit("a").alias(label) for label in ALL_LABELS]
    samples_df = spark.range(300_000).select(
        *label_columns, F.timestamp_millis("id").alias("ts")
    )
    store = DeduplicatedSampleStore(spark, str(tmp_path))
    for value in (2.0, 1.0):
        store.take_in(samples_df.withColumn("value", F.lit(value)))

    partition_counts = (
        store.read()
        .groupBy(F.spark_partition_id(), "value", "copies")
        .count()
        .collect()
    )
    assert {(row.value, row.copies) for row in partition_counts} == {(2.0, 2)}
    assert sum(row["count"] for row in partition_counts) == 300_000
    assert max(row["count"] for row in partition_counts) <= 125_000


def test_skips_partial_aggregation_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr("larder.operators.merging.ROWS_PER_TASK", 100)
    plan = final_plan(
        aggregate_by_key(spark.range(1000).withColumn("n", F.lit(1)), ["id"], n=F.sum)
    )
    _, before_shuffle = plan.split("Exchange")
    assert "Aggregate" not in before_shuffle


def test_hot_key_uses_two_stage_aggregation_with_same_result(spark, monkeypatch):
    monkeypatch.setattr("larder.operators.merging.ROWS_PER_TASK", 100)
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, null, id % 500) AS key", "id", "1L AS n"
    )
    aggregated_df = aggregate_by_key(df, ["key"], id=F.max, n=F.sum)
    assert_same_rows(
        to_tuples(aggregated_df),
        to_tuples(df.groupBy("key").agg(F.max("id"), F.sum("n"))),
    )
    assert final_plan(aggregated_df).count("Exchange") == 2
