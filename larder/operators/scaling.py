"""Feature standardisation to mean 0 and sample standard deviation 1.

Produces the same vectors as `pyspark.ml.feature.StandardScaler`, but stays within Spark codegen,
accepts empty input, and supports incremental updates to a fitted scaler.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import quoted
from larder.functions.validity import is_finite
from larder.sources.inputs import create_local_df

_SCHEMA = "position int, feature string, row_count bigint, mean double, std double"


@dataclass(frozen=True)
class Moments:
    """A feature's count, mean and sample standard deviation. Only count is set for empty input."""

    count: int = 0
    mean: float | None = None
    std: float | None = None

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both datasets (Chan et al., 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        root_sum_squares = math.hypot(
            self.std * math.sqrt(self.count - 1),
            other.std * math.sqrt(other.count - 1),
            delta * math.sqrt(self.count * other.count / count),
        )
        mean = self.mean + delta * other.count / count
        return Moments(count, mean, root_sum_squares / math.sqrt(count - 1))


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the moments of each feature, in feature vector order."""

    moments: dict[str, Moments]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler on `rows` in one pass. All feature values must be finite."""
        agg_exprs = (
            F.array(F.min(column), F.max(column), F.avg(column), F.stddev_samp(column))
            for column in map(_as_double, features)
        )
        count, *feature_stats = rows.agg(F.count("*"), *agg_exprs).first()
        moments = {}
        for name, (minimum, maximum, mean, std) in zip(features, feature_stats):
            # Rounding can give a constant feature a tiny nonzero std, which scaling would amplify.
            is_constant = count > 0 and minimum == maximum
            moments[name] = (
                Moments(count, minimum, 0.0)
                if is_constant
                else Moments(count, mean, std)
            )
        return cls(moments)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.moments)

    def merged(self, other: "Scaler") -> "Scaler":
        """Return a scaler equivalent to one fitted on both datasets."""
        return Scaler(
            {name: m.merged(other.moments[name]) for name, m in self.moments.items()}
        )

    def scaled(self, feature: str) -> Column:
        """Return the feature's z-score, or 0 if it has no variance."""
        moments = self.moments[feature]
        return (
            (_as_double(feature) - moments.mean) / moments.std
            if moments.std
            else F.lit(0.0)
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the scaled `features` vector, which is null unless all features are finite."""
        vector = F.array(*map(self.scaled, self.features))
        return rows.withColumn("features", F.when(is_finite(*self.features), vector))

    def unscaled(self, vector: Sequence[float]) -> list[float]:
        """Inverse-transform a scaled vector to the original feature units."""
        return [x * m.std + m.mean for x, m in zip(vector, self.moments.values())]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, for saving the scaler."""
        rows = [
            (position, feature, moments.count, moments.mean, moments.std)
            for position, (feature, moments) in enumerate(self.moments.items(), 1)
        ]
        return create_local_df(spark, rows, _SCHEMA).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda row: row.position)
        return cls(
            {row.feature: Moments(row.row_count, row.mean, row.std) for row in rows}
        )


def standardise(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a scaler on `rows` and add the scaled `features` vector."""
    return Scaler.fit(rows, features).transform(rows)


def _as_double(feature: str) -> Column:
    return F.col(quoted(feature)).cast("double")
