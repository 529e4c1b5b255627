"""Exploratory analysis jobs run before modelling: prices, attributes, fill policies and baseline selection."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.concurrency import run_concurrently
from rentmark.functions.pricing import COMPARED_ATTRIBUTES
from rentmark.operators.baseline import (
    BY_AREA,
    BY_QUALITY,
    BY_QUALITY_CLASS,
    ESTIMATE_KEY,
    MEAN_OF_ALL,
    TIE_BREAK_COLUMNS,
    Baseline,
    mape,
)
from rentmark.operators.caps import NO_CAPS, Caps
from rentmark.operators.census import pair_census
from rentmark.operators.corrected import (
    ANALOGS_NUM,
    estimate_by_rule,
    mape_against_baseline,
)
from rentmark.operators.fill_policy import BASELINE_POLICY, FillPolicy
from rentmark.operators.flats import canonical_flats
from rentmark.operators.point_in_time import compute_as_of_estimates
from rentmark.operators.policy_trials import compare_policies, read_policies
from rentmark.operators.prepare import Preparation
from rentmark.operators.prices import (
    LISTING_POPULATIONS,
    price_populations,
    score_train_estimates,
)
from rentmark.operators.reports import fill_missing_grid_rows, mark_best
from rentmark.operators.split import SPLITS
from rentmark.operators.summaries import profile_attributes, summarize_values
from rentmark.operators.sweeps import (
    ANALOG_COUNTS,
    AREA_TOLERANCES,
    QUALITY_ANALOG_COUNTS,
    area_coverage,
    nearest_area_gaps,
    rule_coverage,
    score_baselines,
)
from rentmark.sources import store
from rentmark.sources.scratch import checkpoint
from rentmark.sources.tables import collect_small

# Maps (study name, parameter value) to a baseline configuration.
BASELINE_GRID = {
    ("all", None): MEAN_OF_ALL,
    **{
        ("tolerance", limit): Baseline(max_area_diff=limit) for limit in AREA_TOLERANCES
    },
    **{("unsorted", k): Baseline(analogs_num=k) for k in ANALOG_COUNTS},
    **{("area", k): Baseline(analogs_num=k, sort_by=BY_AREA) for k in ANALOG_COUNTS},
    **{
        ("quality_class", k): Baseline(analogs_num=k, sort_by=BY_QUALITY_CLASS)
        for k in ANALOG_COUNTS
    },
    **{
        ("quality", k): Baseline(analogs_num=k, sort_by=BY_QUALITY)
        for k in QUALITY_ANALOG_COUNTS
    },
}


def study_prices(pairs: DataFrame, out: str) -> DataFrame:
    """Write the ``prices`` report on listing prices, price gaps and baseline errors, and the pair ``census``."""

    def write_price_report() -> DataFrame:
        errors = score_train_estimates(pairs).selectExpr(
            "'error' AS population", "pct_error AS value"
        )
        values = price_populations(pairs).union(errors)
        report = summarize_values(
            values, "population", [*LISTING_POPULATIONS, "gap", "error"]
        ).select(
            *["population", "n_values", "n_negative", "mean_value", "stddev"],
            *["q1", "median_value", "q3", "low_fence", "high_fence", "n_outliers"],
        )
        return store.save(report, f"{out}/prices")

    return run_concurrently(
        pairs.sparkSession,
        write_price_report,
        lambda: store.save(pair_census(pairs), f"{out}/census"),
    )[0]


def study_attributes(pairs: DataFrame, out: str) -> DataFrame:
    """Profile the deduplicated flats and write the ``attributes`` report, used to choose a fill policy."""
    return store.save(
        profile_attributes(checkpoint(canonical_flats(pairs))), f"{out}/attributes"
    )


def study_fill_policies(pairs: DataFrame, policies: DataFrame, out: str) -> DataFrame:
    """Write and return the ``comparison`` of a table of fill policies. Invalid rows go to ``invalid_entries``."""
    valid_policies, invalid_entries = read_policies(policies)
    store.save(invalid_entries, f"{out}/invalid_entries")
    return store.save(compare_policies(pairs, valid_policies), f"{out}/comparison")


def replay_valuations(pairs: DataFrame, out: str) -> DataFrame:
    """Write point-in-time ``estimates`` and a ``mape`` report comparing them with estimates from all pair rows."""
    estimates = store.save(compute_as_of_estimates(pairs), f"{out}/estimates")
    comparison = estimates.dropna(
        subset=["target_price", "paired_price"]
    ).withColumnRenamed("paired_price", "baseline_price")
    store.save(
        mape_against_baseline(comparison).withColumnRenamed(
            "baseline_mape", "paired_mape"
        ),
        f"{out}/mape",
    )
    return estimates


def _prepare_search_input(
    preparation: Preparation, baselines: Iterable[Baseline]
) -> DataFrame:
    """Prune the prepared pairs to the columns the baselines need and checkpoint the result."""
    baseline_columns = [
        name
        for baseline in baselines
        for name in (*baseline.sort_by, baseline.price_column)
    ]
    required_columns = dict.fromkeys(
        ["split", "a_offer_id", *TIE_BREAK_COLUMNS, *BY_AREA, *baseline_columns]
    )
    return checkpoint(preparation.baseline_pairs().select(*required_columns))


def choose_baseline(
    pairs: DataFrame, configs: DataFrame, out: str, policy: FillPolicy = BASELINE_POLICY
) -> DataFrame:
    """Select the baseline config with the lowest train error and use it to estimate prices for all splits.

    Writes and returns the ``estimates``. Also writes their ``mape``, the best ``setting``, the ``grid`` of all valid
    configs with their train error and percentage of train objects covered, and the ``invalid_settings``.
    If no config is selected, the estimates are empty.
    """
    baselines = {
        row.config_id: Baseline.from_config(row)
        for row in collect_small(configs, "baseline settings")
    }
    valid_baselines = {
        config_id: baseline
        for config_id, baseline in baselines.items()
        if baseline is not None
    }
    store.save(
        configs.filter(~F.col("config_id").isin(*valid_baselines)),
        f"{out}/invalid_settings",
    )
    prepared = _prepare_search_input(
        Preparation(pairs, policy.only(COMPARED_ATTRIBUTES)), valid_baselines.values()
    )
    scores = score_baselines(
        prepared,
        {(key,): baseline for key, baseline in valid_baselines.items()},
        "config_id bigint",
        ["train"],
    )
    coverage = F.broadcast(
        rule_coverage(prepared.filter("split = 'train'"), valid_baselines)
    )
    grid = store.save(
        mark_best(scores, "split", "config_id").join(coverage, "config_id"),
        f"{out}/grid",
    )

    (best_id,) = grid.filter("is_best").select("config_id").first() or [None]
    store.save(configs.filter(F.col("config_id") == best_id), f"{out}/setting")
    estimates = MEAN_OF_ALL.estimate(prepared, "split").limit(0)
    if best_id is not None:
        estimates = valid_baselines[best_id].estimate(prepared, "split")
    columns = [
        *ESTIMATE_KEY,
        "split",
        F.lit(best_id).cast("bigint").alias("config_id"),
        "n_analogs",
        "target_price",
    ]
    estimates = store.save(estimates.select(*columns, "pct_error"), f"{out}/estimates")
    store.save(
        fill_missing_grid_rows(
            mape(estimates, "split"), {"split": SPLITS}, zeros=["n_scored"]
        ),
        f"{out}/mape",
    )
    return estimates


def study_baselines(
    pairs: DataFrame,
    out: str,
    policy: FillPolicy = BASELINE_POLICY,
    caps: Caps = NO_CAPS,
    grid: Mapping[tuple[str, int | None], Baseline] = BASELINE_GRID,
) -> DataFrame:
    """Grid-search each analog selection rule on the train split and write its ``best`` value with the test error.

    ``grid`` maps (study name, parameter value) to a baseline configuration. Also writes the error at every
    ``grid`` point and the ``coverage`` of every area tolerance.
    """
    preparation = Preparation(pairs, policy.only(COMPARED_ATTRIBUTES), caps)
    prepared = _prepare_search_input(preparation, grid.values())
    scores = score_baselines(
        prepared, grid, "study string, value int", ["train", "test"]
    )
    coverage = area_coverage(nearest_area_gaps(prepared, preparation.split))
    scores, _ = run_concurrently(
        pairs.sparkSession,
        lambda: store.save(scores, f"{out}/grid"),
        lambda: store.save(coverage, f"{out}/coverage"),
    )

    scores_by_config = scores.groupBy("study", "value").agg(
        F.expr("max(mape) FILTER (WHERE split = 'train') AS mape"),
        F.expr("max(mape) FILTER (WHERE split = 'test') AS test_mape"),
        F.expr("max(n_scored) FILTER (WHERE split = 'test') AS n_test_scored"),
    )
    best = mark_best(scores_by_config, "study", "value").filter(
        "is_best OR value IS NULL"
    )
    best = best.selectExpr(
        "study",
        "value AS best_value",
        "mape AS train_mape",
        "test_mape",
        "n_test_scored",
    )
    studies = list(dict.fromkeys(study for study, _ in grid))
    return store.save(
        fill_missing_grid_rows(best, {"study": studies}, zeros=["n_test_scored"]),
        f"{out}/best",
    )


def try_pricing_rule(
    pairs: DataFrame, out: str, coefficient: Column, analogs_num: int = ANALOGS_NUM
) -> DataFrame:
    """Write the ``estimates`` from a per-pair correction rule and their ``mape``, computed as for all other models."""
    estimates = store.save(
        estimate_by_rule(pairs, coefficient, analogs_num), f"{out}/estimates"
    )
    store.save(mape(estimates), f"{out}/mape")
    return estimates
