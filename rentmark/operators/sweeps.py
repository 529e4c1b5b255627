"""Parameter sweeps that score many baseline settings at once.

Settings that differ only in how many analogs they include use growing prefixes of the same sorted rows. Each
ordering is therefore ranked once, and a running aggregate produces the estimates for all settings in a single pass.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentmark.functions.pricing import percent
from rentmark.functions.reshape import stack_rows
from rentmark.operators.baseline import (
    ESTIMATE_KEY,
    Baseline,
    mape,
    get_tie_break_columns,
    with_differences,
)
from rentmark.operators.ranking import top_k_per_group, window_group_limit_threshold
from rentmark.operators.reducers import bounded_aggregate
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.operators.skew import split_by_hot_keys
from rentmark.operators.split import SPLITS, TimeSplit
from rentmark.session import shuffle_partitions
from rentmark.sources.tables import collect_small, create_small_df

ANALOG_COUNTS = range(1, 21)
QUALITY_ANALOG_COUNTS = range(1, 26)
AREA_TOLERANCES = range(0, 100, 2)
REQUIRED_COVERAGE = 99

_ESTIMATE_COLUMNS = ("rule_no", "split", "a_price", "target_price")


def score_baselines(
    pairs: DataFrame,
    settings: Mapping[tuple, Baseline | None],
    label_schema: str,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Compute ``n_scored`` and ``mape`` for each setting and split. ``pairs`` must have a ``split`` column.

    The keys of ``settings`` populate the columns of ``label_schema``. Duplicate settings are computed once, and a
    setting of None scores no rows.
    """
    pairs = pairs.filter(F.col("split").isin(*splits))
    rule_ids = {
        rule: rule_id
        for rule_id, rule in enumerate(dict.fromkeys(filter(None, settings.values())))
    }
    nearest_rules, tolerance_rules, estimates = {}, {}, []
    top_k_limit = window_group_limit_threshold(pairs)
    for rule, rule_id in rule_ids.items():
        is_batchable = isinstance(rule.reducer, str) and rule.price_column == "b_price"
        if is_batchable and rule.keeps_nearest and rule.analogs_num <= top_k_limit:
            nearest_rules[rule_id] = rule
        elif is_batchable and not rule.keeps_nearest and rule.reducer == "mean":
            tolerance_rules[rule_id] = rule
        else:
            estimates.append(
                rule.estimate(pairs, "split").withColumn("rule_no", F.lit(rule_id))
            )
    if nearest_rules:
        estimates += [
            _nearest_estimates(df, nearest_rules)
            for df in _repartition_by_object(pairs, nearest_rules)
        ]
    if tolerance_rules or not estimates:
        estimates.append(_tolerance_estimates(pairs, tolerance_rules))

    scores = mape(
        reduce(DataFrame.union, [df.select(*_ESTIMATE_COLUMNS) for df in estimates]),
        "rule_no",
        "split",
    )
    grid = create_small_df(
        pairs.sparkSession,
        [
            (*label, split, rule_ids.get(rule))
            for label, rule in settings.items()
            for split in splits
        ],
        f"{label_schema}, split string, rule_no int",
    )
    scored = grid.join(F.broadcast(scores), ["rule_no", "split"], "left")
    return scored.selectExpr(
        *grid.columns[:-1], "coalesce(n_scored, 0) AS n_scored", "mape"
    )


def _steps_until_next(step_col: str, window: WindowSpec, last_step: int) -> Column:
    """Return the ``steps`` a running value applies to: from this row's step up to, but excluding, the next row's."""
    return F.sequence(
        step_col, F.lead(step_col, 1, last_step + 1).over(window) - 1
    ).alias("steps")


def _repartition_by_object(
    pairs: DataFrame, rules: Mapping[int, Baseline]
) -> list[DataFrame]:
    """Split and repartition the pairs so that ranking by multiple orderings shuffles most rows only once.

    Non-skewed rows are repartitioned by object before being replicated for each ordering. Rows with hot keys keep
    their partitioning, so that the top-k limit is applied before they are shuffled.
    """
    orderings = {rule.sort_by for rule in rules.values()}
    diffs_df = with_differences(
        pairs, [name for sort_by in orderings for name in sort_by]
    )
    if len(orderings) == 1:
        return [diffs_df]
    non_skewed_df, skewed_df = split_by_hot_keys(diffs_df, ["a_offer_id"])
    repartitioned_df = non_skewed_df.repartition(
        shuffle_partitions(pairs.sparkSession), "a_offer_id"
    )
    return [repartitioned_df] if skewed_df is None else [repartitioned_df, skewed_df]


def _nearest_estimates(pairs: DataFrame, rules: Mapping[int, Baseline]) -> DataFrame:
    """Compute estimates for k-nearest-analog rules using a running aggregate over each ordering's top rows."""
    orderings = list(dict.fromkeys(rule.sort_by for rule in rules.values()))
    reducers = list(dict.fromkeys(rule.reducer for rule in rules.values()))
    max_analogs = max(rule.analogs_num for rule in rules.values())
    key_cols = [f"key_{index}" for index in range(max(map(len, orderings)))]
    sort_keys = {
        ordering_id: dict.fromkeys(key_cols, F.lit(None))
        | dict(zip(key_cols, map(F.col, sort_by)))
        for ordering_id, sort_by in enumerate(orderings)
    }
    tie_breakers = get_tie_break_columns(pairs)
    candidates = pairs.select(
        "split", "a_offer_id", *tie_breakers, stack_rows("ordering", sort_keys)
    )
    # Put the ID first because Spark sorts fastest when the leading key has high cardinality.
    top_k = top_k_per_group(
        candidates, ["a_offer_id", "ordering"], [*key_cols, *tie_breakers], max_analogs
    ).filter("a_price != 0")

    rank_window = Window.partitionBy(*ESTIMATE_KEY, "ordering").orderBy("place")

    def build_running_aggregate(reducer: str) -> Column:
        ordering_ids = {
            orderings.index(rule.sort_by)
            for rule in rules.values()
            if rule.reducer == reducer
        }
        prices = F.when(F.col("ordering").isin(*ordering_ids), F.col("b_price"))
        return bounded_aggregate(reducer, prices).over(
            rank_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    running_aggregates = top_k.select(
        "split",
        "ordering",
        "a_price",
        F.array(*map(build_running_aggregate, reducers)).alias("reduced"),
        _steps_until_next("place", rank_window, max_analogs),
    ).withColumn("analogs_num", F.explode("steps"))
    rules_df = create_small_df(
        pairs.sparkSession,
        [
            (
                rule_id,
                orderings.index(rule.sort_by),
                rule.analogs_num,
                reducers.index(rule.reducer),
            )
            for rule_id, rule in rules.items()
        ],
        "rule_no int, ordering int, analogs_num int, reducer_no int",
    )
    estimates = running_aggregates.join(
        F.broadcast(rules_df), ["ordering", "analogs_num"]
    )
    return estimates.withColumn("target_price", F.expr("reduced[reducer_no]"))


def _tolerance_estimates(pairs: DataFrame, rules: Mapping[int, Baseline]) -> DataFrame:
    """Compute estimates for rules that average the analogs within an area tolerance, or all analogs.

    Each pair is aggregated once, under the smallest tolerance it satisfies. Running sums cover the larger tolerances.
    """
    tolerances = [
        *sorted({rule.max_area_diff for rule in rules.values()} - {None}),
        None,
    ]
    unbounded_step = len(tolerances) - 1
    step_exprs = [
        f"if(area_total_diff <= {float(limit)!r}D, {step}, NULL)"
        for step, limit in enumerate(tolerances[:-1])
    ]
    first_step = F.expr(
        f"coalesce({', '.join([*step_exprs, str(unbounded_step)])}) AS first_step"
    )
    step_totals = (
        with_differences(pairs, ["area_total_diff"] if unbounded_step else [])
        .filter("a_price != 0 AND b_price IS NOT NULL")
        .groupBy("split", *ESTIMATE_KEY, first_step)
        .agg(F.sum("b_price").alias("total"), F.count("*").alias("n"))
    )
    step_window = Window.partitionBy(*ESTIMATE_KEY).orderBy("first_step")
    cumulative_window = step_window.rowsBetween(Window.unboundedPreceding, 0)
    running_means = step_totals.select(
        "split",
        "a_price",
        (
            F.sum("total").over(cumulative_window) / F.sum("n").over(cumulative_window)
        ).alias("target_price"),
        _steps_until_next("first_step", step_window, unbounded_step),
    ).withColumn("step", F.explode("steps"))
    rule_steps = [
        (rule_id, tolerances.index(rule.max_area_diff))
        for rule_id, rule in rules.items()
    ]
    return running_means.join(
        F.broadcast(
            create_small_df(pairs.sparkSession, rule_steps, "rule_no int, step int")
        ),
        "step",
    )


def score_configs(pairs: DataFrame, configs: DataFrame) -> DataFrame:
    """Validate a table of analyst-provided settings and score the valid ones on every split."""
    rules = {
        row.config_id: Baseline.from_config(row)
        for row in collect_small(configs, "baseline settings")
    }
    settings = {
        (config_id, rule is not None): rule for config_id, rule in rules.items()
    }
    scores = score_baselines(pairs, settings, "config_id bigint, is_valid boolean")
    return scores.select("config_id", "split", "is_valid", "n_scored", "mape")


def rule_coverage(pairs: DataFrame, rules: Mapping[int, Baseline]) -> DataFrame:
    """Compute ``coverage`` per ``config_id``: the percentage of objects with at least one analog under the rule."""

    def is_covered(rule: Baseline) -> Column:
        if rule.max_area_diff is None:
            return F.lit(rule.analogs_num is None or rule.analogs_num > 0)
        return F.col("min_area_diff") <= rule.max_area_diff

    by_object = with_differences(pairs, ["area_total_diff"]).groupBy("a_offer_id")
    min_diffs = by_object.agg(F.min("area_total_diff").alias("min_area_diff"))
    coverage_exprs = [
        100 * F.avg(F.when(is_covered(rule), 1).otherwise(0)) for rule in rules.values()
    ]
    coverage_values = min_diffs.agg(*coverage_exprs).first() if coverage_exprs else ()
    return create_small_df(
        pairs.sparkSession,
        zip(rules, coverage_values),
        "config_id bigint, coverage double",
    )


def nearest_area_gaps(pairs: DataFrame, time_split: TimeSplit) -> DataFrame:
    """Return each object's ``split`` and ``min_area_diff``, the smallest area difference among its analogs."""
    by_object = with_differences(pairs, ["area_total_diff"]).groupBy("a_offer_id")
    return time_split.label_objects(
        by_object.agg(F.min("area_total_diff").alias("min_area_diff"))
    )


def area_coverage(
    min_diffs: DataFrame, tolerances: Sequence[int] = AREA_TOLERANCES
) -> DataFrame:
    """Count the objects from :func:`nearest_area_gaps` that have an analog within each tolerance, per split."""
    map_entries = ", ".join(
        f"{tolerance}, count_if(min_area_diff <= {tolerance})"
        for tolerance in tolerances
    )
    counts = (
        min_diffs.groupBy("split")
        .agg(F.count("*").alias("n_objects"), F.expr(f"map({map_entries}) AS counts"))
        .select(
            "split",
            "n_objects",
            F.explode("counts").alias("max_area_diff", "n_covered"),
        )
    )
    coverage = fill_missing_grid_rows(
        counts,
        {"split": SPLITS, "max_area_diff": tolerances},
        zeros=["n_objects", "n_covered"],
    )
    return coverage.withColumn("coverage", percent("n_covered", "n_objects"))


def find_min_tolerance(
    coverage: DataFrame, min_coverage: float = REQUIRED_COVERAGE
) -> DataFrame:
    """Return :func:`area_coverage` per split at the smallest tolerance covering ``min_coverage`` percent of train."""
    rows = collect_small(coverage, "coverage figures")
    train_rows = [row for row in rows if row.split == "train" and row.n_objects]
    min_tolerance = min(
        (row.max_area_diff for row in train_rows if row.coverage >= min_coverage),
        default=None,
    )
    rows_by_split = {
        row.split: {"split": row.split, "n_objects": row.n_objects} for row in rows
    }
    rows_by_split |= {
        row.split: row.asDict() for row in rows if row.max_area_diff == min_tolerance
    }
    schema = "split string, max_area_diff int, n_objects bigint, n_covered bigint, coverage double"
    return create_small_df(coverage.sparkSession, rows_by_split.values(), schema)


def find_worst_matches(min_diffs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` objects from :func:`nearest_area_gaps` with the largest ``min_area_diff``, ranked from 1."""
    top_k = (
        min_diffs.filter("min_area_diff IS NOT NULL")
        .orderBy(F.desc("min_area_diff"), "a_offer_id")
        .limit(k)
    )
    sorted_df = top_k.selectExpr(
        "sort_array(collect_list(struct(-min_area_diff, a_offer_id, min_area_diff))) AS worst"
    )
    return sorted_df.select(F.posexplode("worst")).selectExpr(
        "pos + 1 AS place", "col.a_offer_id", "col.min_area_diff"
    )
