"""Test binning, drift and correlation on known values, and compare approximate queries with exact results."""

import math
import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentmark.functions.pricing import round_half_even
from rentmark.operators.census import approx_census
from rentmark.operators.correlation import pairwise_correlation
from rentmark.operators.distributions import histograms
from rentmark.operators.flats import canonical_flats
from rentmark.operators.prices import price_populations
from rentmark.operators.quantiles import QUARTILES, approx_quantiles
from rentmark.operators.split import hashed_split
from rentmark.operators.trends import bootstrap_intervals, poisson_draws
from rentmark.queries import flat_profiles, pair_profiles, splits
from rentmark.sources.tables import read_pairs, create_small_df
from tests.support import assert_same_rows, get_physical_plan, settings


def test_rounding_matches_numpy(spark):
    values = [0.285, 2.675, 1.015, 0.125, -0.375]
    rounded = (
        spark.range(1)
        .select(*[round_half_even(F.lit(value), 2) for value in values])
        .first()
    )
    assert list(rounded) == list(np.round(values, 2))


def test_histogram_matches_numpy_at_and_near_bin_edges(spark):
    edges = np.linspace(0.1, 7.3, 51)
    values = np.concatenate(
        [edges, np.nextafter(edges, -np.inf), np.nextafter(edges, np.inf)[::2]]
    )
    values_df = create_small_df(
        spark, [("x", value) for value in [*values, None]], "name string, value double"
    )
    bins = histograms(values_df, "name", {"x": (0.1, 7.3)}).orderBy("bin_no").collect()
    assert [row.n for row in bins] == list(np.histogram(values, edges)[0])


def make_train_test_df(spark, train, test):
    return create_small_df(
        spark,
        [("train", x) for x in train] + [("test", x) for x in test],
        "split string, x double",
    )


def test_correlation_drops_nulls_pairwise_and_is_stable_with_large_offset(spark):
    noise = np.random.default_rng(5).normal(size=(3, 200))
    pdf = pd.DataFrame(
        {
            "far": 1e9 + noise[0],
            "near": noise[0] + noise[1],
            "gappy": noise[2],
            "step": 0.1,
        }
    )
    pdf.loc[:99, ["gappy", "step"]] = [np.nan, 0.7]
    corr_pdf = pairwise_correlation(
        spark.createDataFrame(pdf).replace(np.nan, None)
    ).toPandas()
    matrix = corr_pdf.pivot(
        index="measure_x", columns="measure_y", values="pearson_r"
    ).loc[pdf.columns, pdf.columns]
    np.testing.assert_allclose(matrix, pdf.corr(), atol=1e-6)
    assert math.isnan(matrix.loc["gappy", "step"])


@pytest.mark.parametrize("outlier", [1e9, 1e15])
def test_outlier_paired_with_null_does_not_affect_correlation(spark, outlier):
    noise = np.random.default_rng(7).normal(size=(2, 200))
    pdf = pd.DataFrame(
        {"deposit": [outlier, *(50 + noise[0])], "area": [None, *noise.sum(axis=0)]}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30}):
        rows = pairwise_correlation(
            spark.createDataFrame(pdf).replace(np.nan, None).repartition(2)
        ).collect()
    expected = pdf.corr().stack().to_dict()
    assert {row[:2]: row.pearson_r for row in rows} == pytest.approx(expected, abs=1e-9)


def assert_near_quantile(estimate, values, p):
    rank_tolerance = 0.001 * len(values) + 1
    assert estimate in set(values)
    assert (
        (values < estimate).sum() - rank_tolerance
        <= p * len(values)
        <= (values <= estimate).sum() + rank_tolerance
    )


def test_approx_iqr_fences_are_within_tolerance_and_outlier_counts_are_exact(
    spark, awkward_dir
):
    populations = (
        price_populations(read_pairs(spark, awkward_dir))
        .toPandas()
        .dropna()
        .groupby("population")
        .value
    )
    report = pair_profiles.approx_price_fences(spark, awkward_dir).collect()
    assert len(report) == 4
    for row in report:
        values = populations.get_group(row.population)
        for estimate, p in ((row.q1, 0.25), (row.median_value, 0.5), (row.q3, 0.75)):
            assert_near_quantile(estimate, values, p)
        assert row.high_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (row.n_values, row.n_outliers) == (
            len(values),
            (~values.between(row.low_fence, row.high_fence)).sum(),
        )


def test_approx_quantiles_bound_sketch_count_and_rank_error_on_large_input(spark):
    values_df = spark.range(0, 200_000, 1, 40).selectExpr(
        "'gap' AS name", "exp(randn(1)) AS value"
    )
    quantiles_df = approx_quantiles(values_df, ["name"], QUARTILES)
    assert re.search(
        r"partial_percentile_approx.*\n.*RoundRobinPartitioning\(8\)",
        get_physical_plan(quantiles_df),
    )
    estimates = quantiles_df.first()
    values = values_df.toArrow()["value"].to_numpy()
    for name, p in QUARTILES.items():
        assert_near_quantile(estimates[name], values, p)


def test_poisson_draws_have_expected_moments_and_are_deterministic_per_seed():
    means = np.array([1, 1, 7, 10**7])
    draws = poisson_draws(means, np.arange(4), 100_000)
    np.testing.assert_allclose(
        [draws.mean(axis=1), draws.var(axis=1)], [means, means], rtol=0.03
    )
    assert abs(np.corrcoef(draws[:2])[0, 1]) < 0.02
    assert (poisson_draws(means[2:3], np.array([2]), 100_000) == draws[2]).all()


def test_approx_attribute_quantiles_are_within_tolerance(spark, awkward_dir):
    flats_pdf = canonical_flats(read_pairs(spark, awkward_dir)).toPandas()
    report = flat_profiles.approx_attribute_quantiles(spark, awkward_dir).collect()
    assert len(report) == 28
    for row in report:
        values = flats_pdf[row.attribute_name].dropna()
        assert row.n_values == len(values)
        for name, p in flat_profiles.PROFILE_QUANTILES.items():
            assert_near_quantile(row[name], values, p)


def test_approx_distinct_counts_are_within_five_percent(spark):
    pairs_df = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 0, id % 30011) AS a_offer_id",
        "20000 + id % 50021 AS b_offer_id",
        "if(id % 999 = 0, NULL, make_timestamp_ntz(2023, 4 + id % 2, 30, 23, 59, 59)) AS a_actual_dt",
    )
    pdf = pairs_df.toArrow().to_pandas()
    periods = {
        "all": pdf,
        **dict(
            list(pdf.groupby(pdf.a_actual_dt.dt.strftime("%Y-%m").fillna("unknown")))
        ),
    }
    counts_by_period = {
        name: counts for name, *counts in approx_census(pairs_df).collect()
    }
    assert (
        counts_by_period.keys()
        == periods.keys()
        == {"all", "unknown", "2023-04", "2023-05"}
    )
    for name, period in periods.items():
        object_ids = set(period.a_offer_id)
        analog_ids = set(period.b_offer_id)
        key_sets = [
            object_ids,
            analog_ids,
            object_ids | analog_ids,
            set(zip(period.a_offer_id, period.b_offer_id)),
        ]
        assert counts_by_period[name] == [
            len(period),
            *[pytest.approx(len(keys), rel=0.05) for keys in key_sets],
        ]


def test_bootstrap_matches_numpy_resampling_regardless_of_partitioning(spark):
    rng = np.random.default_rng(6)
    samples = {
        "skewed": rng.lognormal(11, 1, 60).round(-4),
        "constant": [0.1] * 40,
        "single": [-7.0],
    }
    rows = [
        (side, date(2023, 5, 1), value)
        for side, values in samples.items()
        for value in values
    ]
    prices_df = create_small_df(
        spark, rows, "side string, valued_on date, value double"
    )
    intervals = bootstrap_intervals(prices_df).toArrow()
    ci_by_side = {
        row["side"]: (row["ci_low"], row["ci_high"]) for row in intervals.to_pylist()
    }
    bounds = np.quantile(
        rng.choice(samples["skewed"], (50_000, 60)).mean(axis=1),
        [0.0002, 0.025, 0.975, 0.9998],
    )
    assert bounds[0] <= ci_by_side["skewed"][0] <= bounds[1]
    assert bounds[2] <= ci_by_side["skewed"][1] <= bounds[3]
    assert (ci_by_side["constant"], ci_by_side["single"]) == ((0.1, 0.1), (-7, -7))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(bootstrap_intervals(prices_df), intervals)


@pytest.mark.parametrize("first_id", [0, 2**40])
def test_hashed_split_has_expected_proportions(spark, first_id):
    sizes = dict(
        spark.range(first_id, first_id + 20_000)
        .groupBy(hashed_split("id"))
        .count()
        .collect()
    )
    for name, fraction in {"train": 0.8, "val": 0.1, "test": 0.1}.items():
        assert abs(sizes[name] - 20_000 * fraction) < 4 * math.sqrt(
            20_000 * fraction * (1 - fraction)
        )


def test_random_split_counts_match_pandas(spark, awkward_dir):
    split_cols = {
        "of_object": hashed_split("a_offer_id"),
        "of_pair": hashed_split("a_offer_id", "b_offer_id"),
    }
    pdf = (
        read_pairs(spark, awkward_dir)
        .withColumns(split_cols)
        .select("a_offer_id", *split_cols)
        .toPandas()
    )
    counts_by_object = {
        row[:2]: row.n_rows
        for row in splits.random_object_split(spark, awkward_dir).collect()
    }
    assert counts_by_object == pdf.groupby(["a_offer_id", "of_object"]).size().to_dict()
    assert len(counts_by_object) == pdf.a_offer_id.nunique()
    object_ids = pdf.groupby("of_pair").a_offer_id.agg(list)
    expected = [
        (name, len(ids), len({*ids}), len({*ids} & {*object_ids["train"]}))
        for name, ids in object_ids.items()
    ]
    assert (
        sorted(map(tuple, splits.random_split(spark, awkward_dir).collect()))
        == expected
    )
