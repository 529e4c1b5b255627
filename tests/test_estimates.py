import pytest
from pyspark.sql import functions as F

from rentmark.operators.baseline import BY_AREA, BY_QUALITY, Baseline, mape, price_range
from rentmark.operators.corrected import (
    area_ratio,
    compute_corrected_estimates,
    explain_pairs,
    with_correction,
)
from rentmark.operators.reducers import Quantile, TrimmedMean
from rentmark.operators.sweeps import score_baselines
from rentmark.plans.studies import try_pricing_rule
from rentmark.sources import store
from rentmark.sources.tables import read_pairs, create_small_df
from tests.support import make_pairs, get_physical_plan, settings

# Baseline config -> hand-calculated estimates for objects 1, 2 and 3, and their MAPE.
WORKED_EXAMPLES = {
    Baseline(): ([120, 160, 70], 26.666667),
    Baseline("median"): ([120, 180, 70], 23.333333),
    Baseline(analogs_num=1, sort_by=BY_AREA): ([90, 210, 60], 11.666667),
    Baseline(analogs_num=2, sort_by=BY_AREA): ([105, 195, 70], 15.833333),
    Baseline("median", 3, sort_by=BY_AREA): ([120, 180, 70], 23.333333),
    Baseline(analogs_num=1, sort_by=BY_QUALITY): ([120, 180, 60], 16.666667),
    Baseline(max_area_diff=0): ([], None),
    Baseline(max_area_diff=4): ([90, 195], 6.25),
    Baseline(max_area_diff=10, analogs_num=1): ([105, 195, 60], 9.166667),
}


@pytest.fixture(scope="module")
def pairs(spark):
    """Build sample pairs. Object 2 has a tie on area, and object 3 has a null sort key and only two analogs."""
    rows = [
        (1, 100, 11, 90, 2, 1, 1.10),
        (1, 100, 12, 120, 5, 0, 0.80),
        (1, 100, 13, 150, 20, 0, 0.70),
        (2, 200, 11, 90, 28, 1, 2.00),
        (2, 200, 15, 180, 4, 0, 1.15),
        (2, 200, 14, 210, 4, 1, 0.95),
        (3, 50, 17, 80, None, 2, 0.50),
        (3, 50, 16, 60, 10, 0, 0.90),
    ]
    schema = (
        "a_offer_id bigint, a_price double, b_offer_id bigint, b_price double, area_total_diff double, "
        "quality_diff double, coefficient double"
    )
    return create_small_df(spark, rows, schema)


def collect_prices(estimates_df):
    return [row.target_price for row in sorted(estimates_df.collect())]


@pytest.mark.parametrize("rule", WORKED_EXAMPLES, ids=repr)
def test_baseline_matches_hand_calculated_estimates(pairs, rule):
    expected_prices, expected_mape = WORKED_EXAMPLES[rule]
    estimates_df = rule.estimate(pairs)
    assert collect_prices(estimates_df) == pytest.approx(expected_prices)
    assert tuple(mape(estimates_df).first()) == (
        len(expected_prices),
        pytest.approx(expected_mape),
    )


def test_sweep_matches_individual_runs(pairs):
    rules = {(i,): rule for i, rule in enumerate([*WORKED_EXAMPLES, None])}
    scores_df = score_baselines(
        pairs.withColumn("split", F.lit("train")), rules, "number int", ["train"]
    )
    expected = [
        (len(estimates), pytest.approx(error))
        for estimates, error in [*WORKED_EXAMPLES.values(), ([], None)]
    ]
    assert [(row.n_scored, row.mape) for row in sorted(scores_df.collect())] == expected


def test_nearest_analog_estimates_shuffle_once_and_prune_columns(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_physical_plan(
            Baseline(analogs_num=3, sort_by=BY_AREA).estimate(
                read_pairs(spark, awkward_dir)
            )
        )
    assert plan.count("Exchange") == 1
    assert plan.split("ReadSchema: ")[1].count(":") == 7


def test_sweep_shuffles_pairs_once_for_all_sort_orders(pairs):
    rules = {
        (i,): Baseline(analogs_num=2, sort_by=order)
        for i, order in enumerate([BY_AREA, BY_QUALITY])
    }
    plan = get_physical_plan(
        score_baselines(pairs.withColumn("split", F.lit("train")), rules, "number int")
    )
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning(a_offer_id")
    assert "Generate inline" in after_shuffle
    assert "Generate" not in before_shuffle


def test_price_range_supports_named_and_custom_reducers(pairs):
    reducers = {
        "named": "sum",
        "function": lambda price: (F.min(price) + F.max(price)) / 2,
        "quantile": Quantile(0.25),
        "trimmed": TrimmedMean(40),
    }
    estimates_df = (
        price_range(pairs, reducers)
        .filter("a_offer_id = 2")
        .select("reducer", "target_price")
    )
    assert dict(estimates_df.collect()) == {
        "named": 480,
        "function": 150,
        "quantile": 135,
        "trimmed": 180,
    }


def test_baseline_supports_custom_price_column(pairs):
    doubled_df = pairs.withColumn("asking_price", F.col("b_price") * 2)
    assert collect_prices(
        Baseline(price_column="asking_price").estimate(doubled_df)
    ) == [240, 320, 140]


@pytest.mark.parametrize(
    ("analogs_num", "reducer", "expected"),
    [
        (None, "mean", [100, 195.5, 47]),
        (2, "mean", [97.5, 203.25, 47]),
        (None, "median", [99, 199.5, 47]),
    ],
)
def test_corrected_estimates_use_analogs_with_smallest_correction(
    pairs, analogs_num, reducer, expected
):
    estimates_df = compute_corrected_estimates(
        with_correction(pairs, F.col("coefficient")), analogs_num, reducer
    )
    assert collect_prices(estimates_df) == pytest.approx(expected)
    assert [row.baseline_price for row in sorted(estimates_df.collect())] == [
        120,
        160,
        70,
    ]


def test_explanation_ranks_every_pair(pairs):
    explained_df = explain_pairs(
        with_correction(pairs, F.col("coefficient")), analogs_num=2
    ).filter("a_offer_id = 2")
    ranks = sorted(
        (row.b_offer_id_num, row.b_offer_id, row.is_used)
        for row in explained_df.collect()
    )
    assert ranks == [(1, 14, True), (2, 15, True), (3, 11, False)]


def test_pricing_rule_scoring_excludes_pairs_with_undefined_correction(spark, out):
    base_row = {
        "a_offer_id": 1,
        "a_price": 100.0,
        "a_area_total": 40.0,
        "b_price": 220.0,
    }
    rows = [
        {**base_row, "b_offer_id": 2, "b_area_total": area}
        for area in (80.0, 0.0, None)
    ]
    assert collect_prices(
        try_pricing_rule(make_pairs(spark, rows), out, area_ratio())
    ) == [110]
    assert tuple(store.load(spark, f"{out}/mape").first()) == (1, pytest.approx(10))
