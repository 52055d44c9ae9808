import math

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array

from larder.operators.cleaning import complete_rows
from larder.operators.scaling import Moments, Scaler, standardise
from larder.plans.workflow import extract_features
from larder.schemas import FEATURES
from larder.sources.inputs import read_input, create_local_df
from tests.support import assert_same_rows, to_tuples


def test_extracted_features_match_mllib(spark, given_dir):
    assembler = VectorAssembler(
        inputCols=FEATURES, outputCol="raw", handleInvalid="skip"
    )
    assembled_df = assembler.transform(
        read_input(spark, given_dir, "products_raw").dropna()
    )
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True).fit(
        assembled_df
    )
    expected = scaler.transform(assembled_df).select("id", vector_to_array("scaled"))
    assert_same_rows(to_tuples(extract_features(spark, given_dir)), to_tuples(expected))


@pytest.mark.parametrize("values", [[], [3.0], [0.1] * 1000])
def test_zero_variance_feature_scales_to_zero(spark, values):
    df = create_local_df(spark, zip(values), "x double")
    assert to_tuples(standardise(df, ["x"]).select("features")) == [([0.0],)] * len(
        values
    )


def test_features_support_any_name_and_numeric_type(spark):
    df = create_local_df(
        spark, [(1, 2), (3, 4), (5, 6)], "`energy-kcal` int, `a.b` decimal(3)"
    )
    features = ["a.b", "energy-kcal"]
    actual = standardise(complete_rows(df, features), features).select("features")
    assert sorted(to_tuples(actual)) == [([-1.0, -1.0],), ([0.0, 0.0],), ([1.0, 1.0],)]


def test_complete_rows_drops_only_nulls_nans_and_infinite_features(spark):
    rows = [(1.0, math.inf, ""), (2.0, 0.0, "NaN")]
    rows += [
        (3.0, math.nan, "a"),
        (4.0, 0.0, None),
        (math.inf, 0.0, "a"),
        (None, 0.0, "a"),
    ]
    complete_df = complete_rows(
        create_local_df(spark, rows, "x double, y float, text string"), ["x"]
    )
    assert sorted(to_tuples(complete_df)) == rows[:2]


@pytest.mark.parametrize(
    "feature, message", [("gone", "absent"), ("text", "not numeric")]
)
def test_features_must_be_numeric_columns(spark, feature, message):
    with pytest.raises(ValueError, match=message):
        complete_rows(create_local_df(spark, [], "text string"), [feature])


@pytest.mark.parametrize("split", [0, 1, 20, 49, 50])
def test_merged_moments_match_full_dataset(split):
    def compute_moments(subset: np.ndarray) -> Moments:
        if not len(subset):
            return Moments()
        return Moments(
            len(subset), subset.mean(), subset.std(ddof=1) if len(subset) > 1 else 0.0
        )

    values = np.random.default_rng(0).normal(1e6, 2, 50)
    merged = compute_moments(values[:split]).merged(compute_moments(values[split:]))
    expected = (50, values.mean(), values.std(ddof=1))
    assert (merged.count, merged.mean, merged.std) == pytest.approx(expected, rel=1e-9)


def test_scaler_round_trip_preserves_feature_order(spark):
    scaler = Scaler({"z": Moments(2, 0.1, 0.3), "a": Moments()})
    loaded = Scaler.from_frame(scaler.to_frame(spark).orderBy("feature"))
    assert (loaded, loaded.features) == (scaler, ("z", "a"))
