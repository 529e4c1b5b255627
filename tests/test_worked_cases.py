"""Tests on small datasets with manually calculated expected results."""

from datetime import date, datetime
from statistics import NormalDist

import pytest

from rentmark.operators.baseline import BY_AREA, Baseline
from rentmark.operators.distributions import date_histogram, density_curves
from rentmark.operators.fill_policy import FillPolicy
from rentmark.operators.flats import canonical_flats
from rentmark.operators.prepare import audit_backfill
from rentmark.operators.split import split_summary
from rentmark.plans import studies
from rentmark.queries.outliers import trim_gap_outliers_until_stable
from rentmark.sources import store
from rentmark.sources.tables import TABLE_SCHEMAS, create_small_df
from tests import made_up
from tests.support import make_pairs


def may(day, hour=0):
    return datetime(2023, 5, day, hour)


def make_pairs_from_tuples(spark, columns, rows):
    return make_pairs(
        spark, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def test_density_is_mean_of_gaussian_kernels(spark):
    df = create_small_df(
        spark,
        [("x", 0.0), ("x", 2.0), ("flat", 1.0), ("flat", 1.0)],
        "measure string, value double",
    )
    bandwidth = 2**0.5 * 2**-0.2
    kernel = NormalDist(0, bandwidth).pdf
    rows = density_curves(df, points=3).orderBy("point_no").collect()
    assert [(row.measure, row.x, row.bandwidth) for row in rows] == [
        ("x", x, pytest.approx(bandwidth)) for x in range(3)
    ]
    endpoint_density = (kernel(0) + kernel(2)) / 2
    assert [row.density for row in rows] == pytest.approx(
        [endpoint_density, kernel(1), endpoint_density]
    )


def test_date_histogram_bins_by_whole_days_with_inclusive_last_bin(spark):
    pairs_df = make_pairs_from_tuples(
        spark,
        "a_actual_dt",
        [(may(1, 23),), (may(3, 23),), (may(4),), (may(13),), (may(13),), (None,)],
    )
    assert sorted(date_histogram(pairs_df, "a_actual_dt", bins=4).collect()) == [
        (0, date(2023, 5, 1), date(2023, 5, 3), 2),
        (1, date(2023, 5, 4), date(2023, 5, 4), 1),
        (2, None, None, 0),
        (3, date(2023, 5, 13), date(2023, 5, 13), 2),
    ]


def test_iterative_trimming_removes_masked_outliers(spark, tmp_path):
    gaps = [1, 2, 3, 4, 5, 6, 7, 13, 100]
    rows = [
        {
            "a_offer_id": gap // 2,
            "b_offer_id": 0,
            "a_target": 500.0,
            "b_price": 500.0 - gap,
        }
        for gap in gaps
    ]
    actual = trim_gap_outliers_until_stable(
        spark, made_up.write_tables(tmp_path, {"analog_pairs": rows})
    ).collect()
    assert sorted(actual) == [
        (1, 9, 6, -3, 13, 1),
        (2, 8, 5, -2.5, 11.5, 1),
        (3, 7, 4, -2, 10, 0),
    ]


def test_backfill_audit_distinguishes_four_value_sources(spark):
    rows = [
        (1, 4, 3, 7, may(1), None, None),
        (1, 4, 3, 7, may(2), 2, None),
        (2, None, None, 1, may(2), None, None),
    ]
    pairs_df = make_pairs_from_tuples(
        spark,
        "a_offer_id a_quality a_floor b_offer_id b_valid_from b_quality b_floor",
        rows,
    )
    assert sorted(
        audit_backfill(
            pairs_df, FillPolicy({"quality": "mean", "floor": "keep"})
        ).collect()
    ) == [
        ("analog", "floor", 0, 1, 0, 2),
        ("analog", "quality", 1, 2, 0, 0),
        ("object", "floor", 2, 0, 0, 1),
        ("object", "quality", 2, 0, 1, 0),
    ]


def test_split_summary_counts_both_types_of_data_leakage(spark):
    rows = [(day, may(day), 100, may(2)) for day in range(1, 11)] + [
        (1, may(20), 10, may(20))
    ]
    summary = split_summary(
        make_pairs_from_tuples(
            spark, "a_offer_id a_actual_dt b_offer_id b_valid_from", rows
        )
    ).collect()
    assert sorted(summary) == [
        ("test", 1, 1, 1, may(10), may(10), 0, 1),
        ("train", 9, 8, 2, may(1), may(8), 1, 0),
        ("val", 1, 1, 1, may(9), may(9), 0, 0),
    ]


def test_canonical_flats_prefers_object_side_then_latest_record_then_greatest_values(
    spark,
):
    rows = [
        (1, None, 10, 1, may(9), 99, 1),
        (2, may(1), 30, 3, None, 90, 1),
        (2, may(2), 20, 3, may(1), 40, 1),
        (2, may(2), None, 3, may(1), 40, 2),
    ]
    pairs_df = make_pairs_from_tuples(
        spark,
        "a_offer_id a_actual_dt a_price b_offer_id b_valid_from b_price b_rooms",
        rows,
    )
    flats = (
        canonical_flats(pairs_df)
        .select("offer_id", "price", "rooms", "origin")
        .collect()
    )
    assert sorted(flats) == [
        (1, 10, None, "object"),
        (2, 20, None, "object"),
        (3, 40, 2, "analog"),
    ]


def test_replay_uses_analog_prices_as_of_valuation_time(spark, out):
    rows = [
        *[(1, may(5), 100, 7, may(1), 50)] * 2,
        (1, may(5), 100, 8, may(6), 500),
        (1, may(5), None, 1, may(1), 100),
        (2, None, 100, 7, may(5), 80),
        (2, None, 100, 7, may(5), 90),
        (2, None, 100, 7, may(5, 1), 70),
    ]
    pairs_df = make_pairs_from_tuples(
        spark, "a_offer_id a_actual_dt a_price b_offer_id b_valid_from b_price", rows
    )
    assert studies.replay_valuations(pairs_df, out).collect() == [
        (1, may(5), 100, 175, 2, 1, 90, 10)
    ]
    assert store.load(spark, f"{out}/mape").first().asDict() == {
        "n_scored": 1,
        "paired_mape": 75,
        "mape": 10,
    }


def test_fill_policy_comparison_excludes_invalid_entries(spark, out):
    rows = [(1, 100, 50, 25, 7, 80, None, None), (1, 100, 50, 25, 8, None, 50, None)]
    columns = " ".join(
        f"{side}_{name}"
        for side in "ab"
        for name in ("offer_id", "price", "area_total", "living_area")
    )
    entries = [
        ("full", "area_total", "40"),
        ("full", "living_area", "change"),
        ("full", "price", "mean"),
    ]
    policies_df = create_small_df(
        spark, [*entries, ("bare", "rooms", "Mean")], TABLE_SCHEMAS["fill_policies"]
    )
    comparison_df = studies.study_fill_policies(
        make_pairs_from_tuples(spark, columns, rows), policies_df, out
    ).filter("split = 'test'")
    assert sorted(comparison_df.collect()) == [
        ("bare", "test", 3, 0, 2, 1, 20),
        ("full", "test", 4, 4, 0, 1, 15),
    ]
    assert store.load(spark, f"{out}/invalid_entries").collect() == [
        ("bare", "rooms", "Mean")
    ]
