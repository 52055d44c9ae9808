"""Clustering of similar rows into connected components without materialising the matching pairs.

A similarity join first deduplicates its rows by content, then compares them in tiles of bounded
size. For each member, a tile emits only a link count and one member that it is connected to. This
module sums the counts and merges those edges into connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.corpus import KEY_TYPE
from larder.llm.interim import materialise, temporary
from larder.operators.joins import salted_join

TILE_LINKS_SCHEMA = f"key {KEY_TYPE}, root {KEY_TYPE}, n_links bigint"


def deduplicate_by_content(df: DataFrame) -> DataFrame:
    """Return one row per non-null `content`, with its minimum `key`, `copies` and other columns."""
    other_aggs = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in ("key", "content")
    ]
    grouped = df.filter(F.col("content").isNotNull()).groupBy("content")
    return grouped.agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), *other_aggs
    )


def assign_components(
    df: DataFrame, deduplicated: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Return each row's `key`, its degree (`n_links`) and its component's minimum key (`root`).

    Rows with the same content are all linked to each other. Rows with null content have no links.
    """
    with temporary(tile_links) as links:
        link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
        roots = connected_components(links.select("key", "root"))
        per_content = (
            deduplicated.join(link_counts, "key", "left")
            .join(roots, "key", "left")
            .select(
                "content",
                (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "key").alias("root"),
            )
        )
        per_row = salted_join(
            df.select("key", "content"), per_content, ["content"], "key", "left"
        )
        n_links = F.zeroifnull("n_links")
        root = F.coalesce("root", "key")
        return materialise(
            per_row.select("key", n_links.alias("n_links"), root.alias("root"))
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in `edges` (key, root) to its component's minimum node, omitting that node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star
    forest. Even a path converges in logarithmically many steps, and no step collects a node's
    adjacency list.
    """
    oriented_cols = [
        F.greatest("key", "root").alias("key"),
        F.least("key", "root").alias("root"),
    ]
    edges = materialise(
        edges.filter(F.col("key") != F.col("root")).select(oriented_cols).distinct()
    )
    while not _is_star_forest(edges):
        with temporary(_large_star(edges)) as large_star_edges:
            edges = materialise(_small_star(large_star_edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("key").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("key", "root")
    joined = salted_join(edges, min_neighbours, ["root"], "key", "left")
    return joined.select("key", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    other_edges = salted_join(edges, min_neighbours, ["key"], "root").filter(
        F.col("root") != F.col("least")
    )
    return (
        min_neighbours.union(other_edges.select("root", "least"))
        .toDF("key", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "key")).alias("is_larger", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("larger"), F.count("*").alias("n")
    )
    return nodes.filter("larger = 1 and n > 1").count() == 0
