"""Tests for the corrections model's holdout accuracy and invariants, mostly using short fits on synthetic market data."""

import math
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from rentmark.model.features import (
    CategoryEncoder,
    FeatureSet,
    find_constant_columns,
    expand_compact_inputs,
)
from rentmark.sources.scratch import checkpoint
from rentmark.sources.tables import read_pairs, create_small_df
from tests import made_up
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    unseen_values = {
        "a_region": "Юг",
        "b_house_guid": "house-new",
        "a_source": 9,
        "delivered_at": made_up.START,
    }
    arrivals = [row | unseen_values for row in made_up.market(60, seed=9)]
    tables = {"analog_pairs": made_up.market(400), "pair_arrivals": arrivals}
    return made_up.write_tables(tmp_path_factory.mktemp("market"), tables)


@pytest.fixture(scope="module")
def pairs(spark, market_dir):
    return read_pairs(spark, market_dir)


@pytest.mark.parametrize(
    "column",
    [
        "a_price",
        "price_coeff",
        "price_diff",
        "a_price_per_metre",
        "label",
        "b_offer_id",
    ],
)
def test_feature_set_rejects_target_leakage_columns(column):
    with pytest.raises(ValueError, match=column):
        FeatureSet(("a_rooms", column))


def test_out_of_fold_encoding_excludes_labels_of_same_object(spark):
    df = create_small_df(
        spark,
        [(1, "lonely", 5.0)] * 20 + [(2, None, 1.0)],
        "a_offer_id bigint, house string, y double",
    )
    encoder = CategoryEncoder.fit(df, ["house"], F.col("y"))
    assert {row.house for row in encoder.encode(df, out_of_fold=True).collect()} == {0}
    assert {row.house for row in encoder.encode(df).collect()} == {0, 2.5}


@pytest.mark.parametrize(
    "names", [(), ("house",), ("a_quality", "house", "a_floor", "b_floor", "b_quality")]
)
def test_expanded_compact_inputs_match_scoring_vectors(spark, names):
    df = create_small_df(
        spark,
        [
            (1, 1.0, 0.1, "x", "top", 3, None),
            (2, 2.0, None, "x", None, None, 1e99),
            (3, 3.0, 2.5, None, "top", 1, 0.0),
        ],
        "a_offer_id int, label double, a_quality double, house string, a_floor string, b_floor int, b_quality double",
    )
    features = FeatureSet.of(df.select(*names))
    encoder = CategoryEncoder.fit(df, features.categories, F.col("label"))
    actual_df = encoder.compact_inputs(df, features).select(
        "label", expand_compact_inputs("floats")
    )
    assert sorted(actual_df.collect()) == sorted(
        encoder.encode(df).select("label", features.values()).collect()
    )


def test_only_candidate_constant_columns_are_fully_scanned(spark, monkeypatch):
    columns = {
        "early": "id % 2",
        "late": "id = 9999",
        "late_gap": "if(id < 9999, 1, NULL)",
        "fixed": "7",
    }
    df = spark.range(0, 10_000, 1, 2).selectExpr(
        *[f"{sql} AS {name}" for name, sql in columns.items()]
    )
    assert find_constant_columns(df.limit(0), df.columns) == list(columns)
    monkeypatch.setattr(df, "selectExpr", select_spy := Mock(wraps=df.selectExpr))
    assert find_constant_columns(df, df.columns) == ["fixed"]
    assert [
        name for name in columns if f"`{name}`" in str(select_spy.call_args_list)
    ] == ["late", "late_gap", "fixed"]


def test_expand_compact_inputs_casts_complete_arrays_and_fills_nulls_alongside_nan(
    spark,
):
    rows = [([1.5, 2.0],), ([None, 2.0],), ([math.nan, None],), ([math.nan, 2.0],)]
    vectors_df = checkpoint(create_small_df(spark, rows, "floats array<float>")).select(
        expand_compact_inputs("floats").alias("values")
    )
    expected = [[1.5, 2], [-1e30, 2], [math.nan, -1e30], [math.nan, 2]]
    np.testing.assert_equal([row.values for row in vectors_df.collect()], expected)
    assert "THEN cast(floats" in get_physical_plan(vectors_df)
