"""Fitted models and their conversion to and from DataFrames."""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from larder.functions.distance import nearest_centre
from larder.operators.scaling import Moments, Scaler
from larder.sources.inputs import create_local_df

MAX_SAVED_CENTROIDS = 100_000


@dataclass(frozen=True, eq=False)
class Centroids:
    """Cluster ids in ascending order, with one row of coordinates in `positions` for each."""

    numbers: tuple[int, ...]
    positions: np.ndarray

    @classmethod
    def numbered(cls, positions: np.ndarray) -> "Centroids":
        """Create centroids with zero-based cluster ids in the given order."""
        return cls(tuple(range(len(positions))), np.asarray(positions, dtype=float))

    def assign(self, rows: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Add the id of the centroid nearest to `features` and the `squared_distance` to it.

        Ties go to the lowest id, and a null vector yields nulls. Requires no join or shuffle.
        """
        df = rows.withColumn(
            "nearest", nearest_centre("features", self.numbers, self.positions)
        )
        columns = {
            prediction: df.nearest.number,
            "squared_distance": df.nearest.distance,
        }
        return df.withColumns(columns).drop("nearest")

    def to_frame(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Return one row per centroid, in the schema expected by `load_centroids`."""
        rows = [
            (model_name, *pair) for pair in zip(self.numbers, self.positions.tolist())
        ]
        schema = "model_name string, prediction int, centroid array<double>"
        return create_local_df(spark, rows, schema).coalesce(1)


def load_centroids(df: DataFrame) -> dict[str, Centroids]:
    """Load models, keyed by name, from the `model_name`, `prediction` and `centroid` columns."""
    rows = df.select("model_name", "prediction", "centroid").take(
        MAX_SAVED_CENTROIDS + 1
    )
    if len(rows) > MAX_SAVED_CENTROIDS:
        raise ValueError(
            f"over {MAX_SAVED_CENTROIDS} centroids; select the models to load"
        )
    models = {}
    for name, model_rows in groupby(sorted(rows), key=lambda row: row.model_name):
        _, cluster_ids, positions = zip(*model_rows)
        models[name] = Centroids(cluster_ids, np.array(positions))
    return models


@dataclass(frozen=True)
class ClusterModel:
    """A fitted scaler and centroids in scaled space, used to assign new products to clusters."""

    scaler: Scaler
    centroids: Centroids

    def score(self, rows: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Add each row's predicted cluster, which is null unless all its features are finite."""
        scored_df = self.centroids.assign(self.scaler.transform(rows), prediction)
        return scored_df.drop("features", "squared_distance")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a single row, so that feature order, scaler and centroids are saved together."""
        scaler_stats = [
            (name, m.count, m.mean, m.std) for name, m in self.scaler.moments.items()
        ]
        schema = (
            "scaler array<struct<feature: string, row_count: bigint, mean: double, std: double>>, "
            "predictions array<int>, centroids array<array<double>>"
        )
        row = (scaler_stats, self.centroids.numbers, self.centroids.positions.tolist())
        return create_local_df(spark, [row], schema)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "ClusterModel":
        row = df.first()
        scaler = Scaler(
            {feature: Moments(*moments) for feature, *moments in row.scaler}
        )
        return cls(scaler, Centroids(tuple(row.predictions), np.array(row.centroids)))
