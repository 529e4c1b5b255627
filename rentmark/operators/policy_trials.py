"""Trying many fill policies on the same pairs at once.

What a policy makes of a flat is reduced to one bit per attribute and the three values that the baseline reads. All
policies travel in one array per flat, so pairs with gaps are joined to the flats once however many policies there are.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.concurrency import map_concurrently
from rentmark.operators.baseline import (
    BY_QUALITY_CLASS,
    MEAN_BY_QUALITY_CLASS,
    TIE_BREAK_COLUMNS,
    mape,
    with_differences,
)
from rentmark.operators.fill import FillStatistics, fit_rules
from rentmark.operators.fill_policy import FillPolicy, FillRule
from rentmark.operators.flats import canonical_flats
from rentmark.operators.prepare import presence_bitmask_sql
from rentmark.operators.ranking import top_k_per_group
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.operators.skew import Lookup
from rentmark.operators.split import SPLITS, TimeSplit
from rentmark.schema import ATTRIBUTES, PREFIXES
from rentmark.sources.scratch import checkpoint, checkpoint_to_parquet
from rentmark.sources.tables import collect_small, create_small_df

_REQUIRED_ATTRIBUTES = ("price", "area_total")
_COMPARED_ATTRIBUTES = (*_REQUIRED_ATTRIBUTES, "quality_class_id")
_SCHEMA = (
    "policy_name string, split string, n_attributes int, n_filled bigint, n_still_null bigint, n_scored bigint, "
    "mape double"
)


def read_policies(table: DataFrame) -> tuple[dict[str, FillPolicy], DataFrame]:
    """Analysts' policies by name, and the invalid entries that were left out. Price and total area are always kept."""
    treatments = defaultdict(lambda: dict.fromkeys(_REQUIRED_ATTRIBUTES, "keep"))
    invalid = []
    for entry in collect_small(table, "rows of fill policies"):
        own, method = (
            treatments[entry.policy_name],
            FillRule.parse(entry.attribute_name, entry.treatment).method,
        )
        if method == "invalid":
            invalid.append(entry)
        elif method != "delete" and entry.attribute_name != "offer_id":
            own[entry.attribute_name] = entry.treatment
    policies = {name: FillPolicy(own) for name, own in treatments.items()}
    return policies, create_small_df(table.sparkSession, invalid, table.schema.toDDL())


def _build_fill_lookup(pairs: DataFrame, policies: list[FillPolicy]) -> Lookup:
    """Per flat, arrays with one entry per policy: the ``bits`` of the attributes present, and the compared values."""
    flats = checkpoint(canonical_flats(pairs))
    rules = list(dict.fromkeys(rule for policy in policies for rule in policy.rules))
    fitted = dict(zip(rules, fit_rules(flats, rules)))

    def outcome(number: int) -> DataFrame:
        policy = policies[number]
        filled = FillStatistics.fit(flats, policy, fitted).fill(flats)
        values = [
            f"double({name if name in policy.kept else 'NULL'}) AS {name}"
            for name in _COMPARED_ATTRIBUTES
        ]
        return filled.selectExpr(
            "offer_id",
            f"{number} AS policy_no",
            f"{presence_bitmask_sql(ATTRIBUTES)} AS bits",
            *values,
        )

    each = reduce(
        DataFrame.union,
        map_concurrently(pairs.sparkSession, outcome, range(len(policies))),
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("policy_no", "bits", *_COMPARED_ATTRIBUTES))
    ).alias("each")
    arrays = [f"each.{name}" for name in ("bits", *_COMPARED_ATTRIBUTES)]
    return Lookup(
        each.groupBy("offer_id").agg(in_order).select("offer_id", *arrays), "offer_id"
    )


def _kept_attributes_mask(policy: FillPolicy) -> str:
    return f"{sum(1 << ATTRIBUTES.index(name) for name in policy.kept)}L"


def _explode_by_policy(rows: DataFrame, policies: list[FillPolicy]) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(_kept_attributes_mask, policies))})) AS (policy_no, kept)",
    )


def _count_fills_and_nulls(
    labelled: DataFrame, outcomes: Lookup, policies: list[FillPolicy]
) -> DataFrame:
    """``n_filled`` and ``n_still_null`` per policy and split. Patterns of nulls are counted before they are joined."""
    sides = ", ".join(f"{prefix}offer_id, {prefix}bits" for prefix in PREFIXES)
    sightings = labelled.selectExpr("split", f"stack(2, {sides}) AS (offer_id, bits)")
    own = checkpoint_to_parquet(sightings.groupBy("split", "offer_id", "bits").count())
    patterns = (
        outcomes.attach(own, prefix="flat_")
        .groupBy("split", "bits", "flat_bits")
        .agg(F.sum("count").alias("n"))
    )
    return (
        _explode_by_policy(patterns, policies)
        .groupBy("policy_no", "split")
        .agg(
            F.expr(
                "sum(n * bit_count(kept & ~bits & flat_bits[policy_no])) AS n_filled"
            ),
            F.expr(
                "sum(n * bit_count(kept & ~bits & ~flat_bits[policy_no])) AS n_still_null"
            ),
        )
    )


def _select_nearest_pairs(
    pairs: DataFrame, outcomes: Lookup, policies: list[FillPolicy]
) -> DataFrame:
    """Each object's nearest filled pairs under each policy.

    Filling leaves alone a pair that has all compared values. Such pairs need no join, and are cut down to the nearest
    once for all policies that keep the same values.
    """
    carried = ["a_offer_id", "b_offer_id", "b_valid_from"]
    values = {
        side + name: (side, name) for side in PREFIXES for name in _COMPARED_ATTRIBUTES
    }

    def first_of(rows: DataFrame, *keys: str) -> DataFrame:
        order = [*BY_QUALITY_CLASS, *TIE_BREAK_COLUMNS]
        n_nearest = MEAN_BY_QUALITY_CLASS.analogs_num
        return top_k_per_group(
            with_differences(rows, BY_QUALITY_CLASS), keys, order, n_nearest
        ).select(*rows.columns)

    def filled_if_kept(side: str, name: str) -> str:
        value = f"coalesce({side}{name}, {side}flat_{name}[policy_no])"
        return f"if(getbit(kept, {ATTRIBUTES.index(name)}) = 1, {value}, NULL) AS {side}{name}"

    rows = pairs.select(*carried, *values)
    has_gap = F.expr(" OR ".join(f"{column} IS NULL" for column in values))
    joined = with_gaps = rows.filter(has_gap)
    for side in PREFIXES:
        joined = outcomes.attach(joined, [f"{side}offer_id"], f"{side}flat_", with_gaps)
    filled = [filled_if_kept(side, name) for side, name in values.values()]
    candidates = [
        _explode_by_policy(joined, policies).selectExpr(*carried, *filled, "policy_no")
    ]

    numbers_by_dropped = defaultdict(list)
    for number, policy in enumerate(policies):
        dropped = tuple(
            column for column, (_, name) in values.items() if name not in policy.kept
        )
        numbers_by_dropped[dropped].append(number)
    for dropped, numbers in numbers_by_dropped.items():
        whole = rows.filter(~has_gap).withColumns(
            dict.fromkeys(dropped, F.lit(None).cast("double"))
        )
        candidates.append(
            first_of(whole, "a_offer_id").withColumn(
                "policy_no", F.explode(F.lit(numbers))
            )
        )
    return first_of(
        reduce(DataFrame.unionByName, candidates), "a_offer_id", "policy_no"
    )


def compare_policies(pairs: DataFrame, policies: Mapping[str, FillPolicy]) -> DataFrame:
    """Per policy and time split: the nulls that it fills and leaves, and the error of the baseline on its result."""
    no_rows = create_small_df(pairs.sparkSession, [], _SCHEMA)
    if not policies:
        return no_rows
    numbered = list(policies.values())
    split = TimeSplit(pairs)
    outcomes = _build_fill_lookup(pairs, numbered)
    bits = [
        f"{presence_bitmask_sql(ATTRIBUTES, prefix)} AS {prefix}bits"
        for prefix in PREFIXES
    ]
    gaps = _count_fills_and_nulls(
        split.label(pairs.selectExpr("a_actual_dt", "a_offer_id", "b_offer_id", *bits)),
        outcomes,
        numbered,
    )
    nearest = _select_nearest_pairs(pairs, outcomes, numbered).groupBy(
        "a_offer_id", "a_price", "policy_no"
    )
    estimates = split.label_objects(nearest.agg(F.avg("b_price").alias("target_price")))

    grid = {"policy_no": range(len(policies)), "split": SPLITS}
    counts = ["n_filled", "n_still_null"]
    report = fill_missing_grid_rows(
        gaps.join(mape(estimates, *grid), list(grid)), grid, zeros=[*counts, "n_scored"]
    )
    labels = {
        "policy_name": list(policies),
        "n_attributes": [1 + len(policy.kept) for policy in policies.values()],
    }
    report = report.withColumns(
        {name: F.lit(values)[F.col("policy_no")] for name, values in labels.items()}
    )
    return report.select(*no_rows.columns)
