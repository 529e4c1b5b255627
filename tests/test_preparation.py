import math
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rentmark.operators.caps import STUDY_CAPS, Caps
from rentmark.operators.fill import FillStatistics
from rentmark.operators.fill_policy import BASELINE_POLICY, FillPolicy
from rentmark.operators.policy_trials import compare_policies
from rentmark.operators.prepare import (
    Preparation,
    baseline_pairs,
    fit_flats,
    training_pairs,
)
from rentmark.operators.ranking import numbered_copies
from rentmark.operators.skew import Lookup
from rentmark.operators.split import (
    SPLITS,
    TimeSplit,
    sized_holdouts,
    with_shuffled_split,
)
from rentmark.plans.prepare import (
    cap_pairs,
    hold_out,
    prepare_baseline,
    prepare_corrections,
    read_split,
    split_pairs,
    split_pairs_randomly,
)
from rentmark.schema import PREFIXES
from rentmark.session import BROADCAST_BYTES
from rentmark.sources import store
from rentmark.sources.tables import read_pairs, read_table
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_pairs,
    get_physical_plan,
    settings,
)

APRIL = datetime(2023, 4, 1)
MAY = datetime(2023, 5, 1)


def test_nulls_are_backfilled_from_listing_before_policy_imputation(spark):
    columns = "a_offer_id a_area_total a_living_area a_quality "
    columns += "b_offer_id b_valid_from b_area_total b_living_area b_quality"
    rows = [
        (1, 40, 20, 2, 11, APRIL, 60, 30, None),
        (2, 80, None, None, 1, MAY, 40, None, 5),
        (2, 80, None, None, 11, MAY, 60, 45, 4),
    ]
    filled_df = baseline_pairs(
        make_pairs(spark, [dict(zip(columns.split(), row)) for row in rows])
    )
    sorted_df = filled_df.orderBy("a_offer_id", "b_offer_id")
    actual_df = sorted_df.select(
        "a_living_area", "a_quality", "b_living_area", "b_quality"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (20, 2, 30, 4),
        (50, 3, 20, 5),
        (50, 3, 45, 4),
    ]


def test_policy_keeps_only_listed_columns_and_upcasts_only_for_fractional_fills(spark):
    rows = [
        {
            "a_offer_id": i,
            "b_offer_id": i,
            "a_rooms": value,
            "a_floor": value,
            "a_source": value,
        }
        for i, value in enumerate([4, 4, 1, 1, None])
    ]
    policy = FillPolicy(
        {
            "rooms": "mode",
            "floor": "mean",
            "source": -1,
            "region": "unknown",
            "haggle": False,
        }
    )
    filled_df = baseline_pairs(make_pairs(spark, rows), policy).filter("a_offer_id = 4")
    actual_df = filled_df.select(
        "a_rooms", "a_floor", "a_source", "a_region", "a_haggle"
    )
    assert tuple(actual_df.first()) == (1, 2.5, -1, "unknown", False)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "int",
        "double",
        "int",
        "string",
        "boolean",
    ]
    assert len(filled_df.columns) == 3 + 2 * 6 + 1


@pytest.mark.parametrize(
    "treatments",
    [{"metro": "keep"}, {"region": "mean"}, {"quality": "Mean"}, {"haggle": None}],
)
def test_invalid_policies_are_rejected(treatments):
    with pytest.raises(ValueError, match=next(iter(treatments))):
        FillPolicy(treatments)


def test_fill_statistics_round_trip_through_save_and_load(spark, awkward_dir, out):
    pairs = read_pairs(spark, awkward_dir)
    _, fitted_stats = fit_flats(
        pairs, BASELINE_POLICY.changed(region="mode", is_apartment_mean="median")
    )
    fitted_stats.save(out)
    assert_same_rows(
        FillStatistics.load(spark, out).fill(pairs, PREFIXES),
        fitted_stats.fill(pairs, PREFIXES),
    )


def test_caps_are_optional_preserve_columns_and_are_pushed_down(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "analog_pairs")
    assert Caps().apply(raw_df).count() == raw_df.count()
    capped_df = Caps(object_price=172_500).apply(raw_df)
    assert_same_rows(capped_df, raw_df.filter("a_target <= 172500"))
    assert "LessThanOrEqual(a_target,172500" in get_physical_plan(capped_df)


@pytest.mark.parametrize(
    ("n_objects", "sizes"), [(10, [8, 1, 1]), (25, [20, 2, 3]), (9, [7, 0, 2])]
)
def test_split_sizes_round_down_and_each_row_is_assigned_once(spark, n_objects, sizes):
    rows = [
        {
            "a_offer_id": i,
            "b_offer_id": 0,
            "a_actual_dt": MAY + timedelta(days=day_offset - i),
        }
        for i in range(n_objects)
        for day_offset in (0, 100)
    ]
    pairs = make_pairs(spark, rows).select("a_offer_id", "a_actual_dt")
    splits = TimeSplit(pairs).parts(pairs)
    assert [splits[name].count() for name in SPLITS] == [2 * size for size in sizes]
    assert {row.a_offer_id for row in splits["test"].collect()} == set(range(sizes[2]))
    objects_df = with_shuffled_split(pairs).select("a_offer_id", "split").distinct()
    shuffled_sizes = Counter(row.split for row in objects_df.collect())
    assert [shuffled_sizes[name] for name in SPLITS] == sizes


def test_baseline_input_is_stored_partitioned_by_split(spark, awkward_dir, out):
    pairs = read_pairs(spark, awkward_dir)
    caps = Caps(rooms=10)
    prepared_df = prepare_baseline(pairs, out, caps=caps)
    sizes = {
        row.split: row.n_rows
        for row in store.load(spark, f"{out}/split_sizes").collect()
    }
    assert sum(sizes.values()) == caps.apply(pairs).count()
    assert read_split(spark, out, "test").count() == sizes["test"]
    partition_df = spark.read.parquet(str(next(Path(out).glob("pairs/*/part=val"))))
    assert (len(partition_df.columns), partition_df.count()) == (95, sizes["val"])
    null_counts = {
        row.column_name: row.n_null
        for row in store.load(spark, f"{out}/nulls_left").collect()
    }
    assert (null_counts["a_quality"], null_counts["a_floor"]) == (
        0,
        prepared_df.filter("a_floor IS NULL").count(),
    )


def test_training_table_is_stored_with_feature_metadata(spark, awkward_dir, out):
    training_df = prepare_corrections(read_pairs(spark, awkward_dir), out)
    features = dict(store.load(spark, f"{out}/features").collect())
    assert (len(training_df.columns), len(features)) == (84, 78)
    assert {*training_df.columns} - {*features} == {
        "a_offer_id",
        "b_offer_id",
        "a_price",
        "b_price",
        "label",
        "split",
    }
    assert sorted(filter(features.get, features)) == [
        "a_house_guid",
        "a_region",
        "b_house_guid",
        "b_region",
    ]


def test_split_filter_is_applied_before_both_backfill_joins(spark, awkward_dir):
    with settings(spark, LARGE_SCALE_CONF):
        preparation = Preparation(
            read_pairs(spark, awkward_dir), BASELINE_POLICY.only(["price", "quality"])
        )
        val_df = preparation.filled_pairs("val")
        plan_lines = get_physical_plan(val_df).splitlines()
        assert_same_rows(val_df, preparation.filled_pairs().filter("split = 'val'"))
    backfill_indices = [
        i
        for i, line in enumerate(plan_lines)
        if re.search(r"coalesce\([ab]_quality", line)
    ]
    # Spark rewrites the filter as an inner join with the validation objects, plus a date predicate on the only scan.
    (split_join_index,) = [
        i
        for i, line in enumerate(plan_lines)
        if re.search(r"SortMergeJoin \[a_offer.*Inner", line)
    ]
    assert len(backfill_indices) == 2 and max(backfill_indices) + 1 < split_join_index
    assert sum("FileScan" in line for line in plan_lines) == 1
    assert any(
        re.search(r"Filter .*a_actual_dt#\d+ >=", line)
        for line in plan_lines[split_join_index:]
    )


def test_split_and_cap_jobs_preserve_row_values(spark, awkward_dir, out):
    raw_df = read_table(spark, awkward_dir, "analog_pairs")
    objects_df = split_pairs(raw_df, out)
    assert_same_rows(store.load(spark, f"{out}/pairs").select(*raw_df.columns), raw_df)
    expected_val_df = raw_df.join(
        objects_df.filter("split = 'val'"), "a_offer_id", "left_semi"
    )
    assert_same_rows(read_split(spark, out, "val").drop("split"), expected_val_df)

    random_split_df = split_pairs_randomly(raw_df, out, train_percent=50, val_percent=0)
    assert_same_rows(random_split_df.drop("split"), raw_df)
    sizes = Counter(
        row.split
        for row in random_split_df.select("a_offer_id", "b_offer_id", "split")
        .distinct()
        .collect()
    )
    assert sizes["val"] == 0 and sizes["test"] == pytest.approx(sizes["train"], rel=0.3)
    assert_same_rows(cap_pairs(raw_df, out), STUDY_CAPS.apply(raw_df))


def test_holdouts_have_exact_sizes_split_duplicates_and_ignore_partitioning(
    spark, awkward_dir, out
):
    raw_df = read_table(spark, awkward_dir, "analog_pairs")
    holdouts_df = hold_out(raw_df, out, [0, 33, 50, 100])
    percents = [0, 33, 50, 100]
    sizes = Counter(
        row.test_pct
        for row in holdouts_df.filter("is_test").select("test_pct").collect()
    )
    assert [sizes[percent] for percent in percents] == [
        math.ceil(raw_df.count() * percent / 100) for percent in percents
    ]
    assert_same_rows(
        holdouts_df.filter("test_pct = 33").select(*raw_df.columns), raw_df
    )
    assert_same_rows(sized_holdouts(raw_df.repartition(5), percents), holdouts_df)

    partition_df = spark.read.parquet(
        str(next(Path(out).glob("holdouts/*/test_pct=50/is_test=true")))
    )
    ((most_common_row, n_occurrences),) = Counter(raw_df.collect()).most_common(1)
    assert partition_df.columns == raw_df.columns
    assert 0.25 < partition_df.collect().count(most_common_row) / n_occurrences < 0.75
    assert dict(
        sized_holdouts(spark.range(11), [20, 50])
        .filter("is_test")
        .groupBy("test_pct")
        .count()
        .collect()
    ) == {
        20: 3,
        50: 6,
    }


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    rows = numbered_copies(
        spark.range(12).selectExpr("if(id < 10, NULL, 1) AS value"), run=3
    ).collect()
    assert Counter(rows) == Counter([*[(None, i) for i in range(10)], (1, 0), (1, 1)])


def test_holdouts_number_only_duplicates_without_changing_the_sample(
    spark, monkeypatch
):
    df = spark.range(1000).selectExpr("nullif(least(id, 990), 990) AS value")
    numbering_spy = Mock(wraps=numbered_copies)
    monkeypatch.setattr("rentmark.operators.split.numbered_copies", numbering_spy)
    holdout_df = sized_holdouts(df, [50], seed=1).filter("is_test").select("value")
    expected_df = (
        numbered_copies(df)
        .orderBy(F.xxhash64(F.lit(1), "copy", "value", F.isnull("value")))
        .limit(500)
    )
    assert_same_rows(holdout_df, expected_df.select("value"))
    assert numbering_spy.call_args.args[0].count() == 10


@pytest.mark.parametrize("prepare", [baseline_pairs, training_pairs])
def test_large_flats_lookup_is_joined_only_to_pairs_needing_backfill(
    spark, monkeypatch, prepare
):
    base_row = {
        "a_area_total": 50,
        "b_area_total": 40,
        "b_living_area": 20,
        "b_quality": 3,
        "b_valid_from": MAY,
    }
    rows = [
        base_row | {"a_offer_id": i, "b_offer_id": 100 + i, "b_rooms": 2}
        for i in range(50)
    ]
    earlier_rows = [
        rows[0] | {"b_rooms": None},
        rows[1] | {"b_area_total": 80, "b_living_area": None},
    ]
    pairs = make_pairs(
        spark, rows + [row | {"b_valid_from": APRIL} for row in earlier_rows]
    )
    expected = prepare(pairs).toArrow()
    original_attach = Lookup.attach
    shuffled_counts = []

    def attach_spy(lookup, df, *args, **kwargs):
        if not lookup.is_small and "b_offer_id" in df.columns:
            shuffled_counts.append(df.count())
        return original_attach(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    with settings(spark, {BROADCAST_BYTES: 2000}):
        assert_same_rows(prepare(pairs), expected)
    assert shuffled_counts == [2, 2]


def test_policy_comparison_joins_only_pairs_with_nulls_but_ranks_all_pairs(
    spark, monkeypatch
):
    base_row = {
        "a_offer_id": 1,
        "a_price": 100,
        "a_area_total": 50,
        "a_quality_class_id": 2,
    }
    analogs = [
        (11, 100, 54, 2),
        (12, 100, 55, 2),
        (13, 100, 56, 2),
        (14, 400, 50, 5),
        (15, 130, 51, None),
    ]
    columns = ["b_offer_id", "b_price", "b_area_total", "b_quality_class_id"]
    pairs = make_pairs(
        spark, [base_row | dict(zip(columns, analog)) for analog in analogs]
    )
    policies = {
        treatment: FillPolicy(
            {"price": "keep", "area_total": "keep", "quality_class_id": treatment}
        )
        for treatment in ("keep", "2", "delete")
    }
    original_attach, joined_counts = Lookup.attach, []

    def attach_spy(lookup, df, *args, **kwargs):
        if "b_price" in df.columns:
            joined_counts.append(df.count())
        return original_attach(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    rows = compare_policies(pairs, policies).filter("split = 'test'").collect()
    actual = {
        row.policy_name: (row.n_filled, row.n_still_null, row.mape) for row in rows
    }
    assert actual == {
        "keep": (0, 1, 0),
        "2": (1, 0, pytest.approx(10)),
        "delete": (0, 0, pytest.approx(110)),
    }
    assert joined_counts == [1, 1]


def test_backfill_shuffles_only_rows_with_nulls_and_their_source_flats(
    spark, monkeypatch
):
    base_row = {
        "a_area_total": 50,
        "b_area_total": 40,
        "b_rooms": 2,
        "b_valid_from": MAY,
    }
    rows = [base_row | {"a_offer_id": i, "b_offer_id": 100 + i} for i in range(50)]
    pairs = make_pairs(
        spark, [*rows, rows[7] | {"b_rooms": None, "b_valid_from": APRIL}]
    )
    expected = training_pairs(pairs).toArrow()
    original_attach = Lookup.attach
    lookup_ids = []
    area_counts = []

    def attach_spy(lookup, df, *args, **kwargs):
        if lookup.keys == ("offer_id",) and "b_offer_id" in df.columns:
            lookup_ids.append(
                [flat.offer_id for flat in lookup.table.select("offer_id").collect()]
            )
        elif lookup.keys == ("offer_id",):
            area_counts.append(df.filter("area_total IS NOT NULL").count())
        return original_attach(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    with settings(spark, {BROADCAST_BYTES: 2000}):
        assert_same_rows(training_pairs(pairs), expected)
    assert (lookup_ids, area_counts) == ([[7], [107]], [0])
