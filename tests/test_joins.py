import pytest
from pyspark.sql import functions as F

from larder.operators import joins
from larder.operators.numbering import with_consecutive_ids, with_generated_ids
from tests.support import assert_same_rows, final_plan, to_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a skewed join key: 0 in 50% of rows and null in 10%."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 500 END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture
def partners(spark):
    return spark.range(600).selectExpr("id % 300 AS key", "id AS partner")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, partners, how):
    salted_df = joins.salted_join(
        skewed, partners, ["key"], "id", how, rows_per_salt=100
    )
    assert "salt" in final_plan(salted_df)
    assert_same_rows(to_tuples(salted_df), to_tuples(skewed.join(partners, "key", how)))


def test_salting_spreads_hot_key_across_all_partitions(skewed, partners, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    salted_df = joins.salted_join(skewed, partners, ["key"], "id", rows_per_salt=50)
    hot_key_df = salted_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
    partition_sizes = [size for _, size in hot_key_df.groupBy("task").count().collect()]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_keys_below_skew_threshold_are_not_salted(skewed, partners):
    assert "salt" not in final_plan(joins.salted_join(skewed, partners, ["key"], "id"))


@pytest.mark.parametrize(
    "max_rows, join", [(300, "BroadcastHashJoin"), (299, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    skewed, partners, configure, max_rows, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = partners.groupBy("key").count()
    joined_df = joins.Lookup(lookup_df, "key", max_rows).attach_to(skewed, "id")
    assert join in final_plan(joined_df)
    assert_same_rows(to_tuples(joined_df), to_tuples(skewed.join(lookup_df, "key")))


def test_prefilter_keeps_matching_keys_including_null(skewed):
    matching_df = skewed.filter("key IS NULL OR key = 3")
    assert_same_rows(
        to_tuples(joins.prefilter(skewed, matching_df, ["key"])), to_tuples(matching_df)
    )


@pytest.mark.parametrize("limit", ["-1", "64"])
def test_prefilter_is_skipped_when_keys_exceed_broadcast_threshold(
    skewed, configure, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert (
        joins.prefilter(skewed, skewed.filter("key > 400"), ["key"]).count()
        == skewed.count()
    )


def test_ids_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).selectExpr(
        "if(id < 4000, 'a', 'b') AS file", "id * 3 AS line"
    )
    numbered_df = with_consecutive_ids(df.repartition(5), "file", "line")
    assert sorted(to_tuples(numbered_df.select("id", "line"))) == [
        (n, n * 3) for n in range(5000)
    ]


@pytest.mark.parametrize("above", [-(1 << 40), -1, 0, (1 << 33) - 1, 1 << 50])
def test_generated_ids_are_unique_and_above_lower_bound(spark, above):
    ids = [
        row.id for row in with_generated_ids(spark.range(20).toDF("x"), above).collect()
    ]
    assert len(set(ids)) == 20
    assert min(ids) > above
