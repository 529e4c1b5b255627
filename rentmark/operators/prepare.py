"""Prepare model input from loaded pairs: apply caps, fill nulls from unique flats, flag keywords and split by time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.concurrency import map_concurrently, run_concurrently
from rentmark.functions.keywords import LIST_ATTRIBUTES, pack_flags, unpack_flags
from rentmark.functions.pricing import difference_columns, price_ratio
from rentmark.operators.caps import NO_CAPS, Caps
from rentmark.operators.fill import FillStatistics
from rentmark.operators.fill_policy import (
    BASELINE_POLICY,
    CORRECTIONS_POLICY,
    GROUP_FILLED_ATTRIBUTE,
    GROUP_KEY,
    FillPolicy,
)
from rentmark.operators.flats import canonical_flats, flat_states
from rentmark.operators.reports import fill_missing_grid_rows
from rentmark.operators.skew import HashFilter, Lookup
from rentmark.operators.split import TimeSplit
from rentmark.schema import ANALOG, OBJECT, PREFIXES, SIDES, TIME_COLUMNS
from rentmark.sources.scratch import checkpoint, checkpoint_to_parquet


def _required_attributes(
    policy: FillPolicy, extra_attributes: Sequence[str]
) -> list[str]:
    return [
        *extra_attributes,
        *policy.filled,
        "area_total",
        *([GROUP_KEY] if GROUP_FILLED_ATTRIBUTE in policy.filled else []),
    ]


def fit_flats(
    pairs: DataFrame,
    policy: FillPolicy,
    extra_attributes: Sequence[str] = (),
    states: DataFrame | None = None,
) -> tuple[DataFrame, FillStatistics]:
    """Return the deduplicated flats, unfilled and checkpointed, and the policy's fill statistics fitted on them.

    The flats include the attributes required for filling, plus ``extra_attributes``. ``states`` is passed to
    :func:`canonical_flats`.
    """
    flats = checkpoint(
        canonical_flats(
            pairs, _required_attributes(policy, extra_attributes), states=states
        ).drop("origin", "seen_at")
    )
    return flats, FillStatistics.fit(flats, policy)


class Preparation:
    """Preprocessing state fitted on a pair table: its fill ``statistics``, filled flats and time ``split``.

    Caps are applied to the raw values before fitting.
    """

    def __init__(
        self,
        pairs: DataFrame,
        policy: FillPolicy = BASELINE_POLICY,
        caps: Caps = NO_CAPS,
    ):
        self._kept = policy.kept
        self._lists = [name for name in LIST_ATTRIBUTES if name in self._kept]
        self._pairs = caps.apply(pairs)

        def fit_flat_lookup() -> None:
            self._states = checkpoint_to_parquet(
                flat_states(self._pairs, _required_attributes(policy, self._kept))
            )
            flats, self.statistics = fit_flats(
                self._pairs, policy, self._kept, self._states
            )
            filled = self.statistics.fill(flats).select("offer_id", *self._kept)
            self._flats = Lookup(self._pack_lists(filled, [""]), "offer_id")

        _, self.split = run_concurrently(
            pairs.sparkSession, fit_flat_lookup, lambda: TimeSplit(self._pairs)
        )

    def filled_pairs(self, *splits: str) -> DataFrame:
        """Return one row per pair with its time columns, both sides' kept attributes and keyword flags, and ``split``.

        Nulls are backfilled from the listing's filled flat. Non-null values never change. If ``splits`` are given,
        other pairs are filtered out before the joins. Otherwise, when the flats are too large to broadcast, they are
        joined only to pairs for which the fill statistics alone would give different values.
        """
        if splits or self._flats.is_small or not self._kept:
            pairs = self._joined_to_flats(self._pairs, self._flats, self._flats, splits)
        else:
            stats_only_pairs, lookup_pairs = self._set_borrowing_apart()
            lookup_pairs = checkpoint_to_parquet(lookup_pairs)
            side_lookups = map_concurrently(
                stats_only_pairs.sparkSession,
                lambda side: self._flats.narrowed_to(lookup_pairs, [side + "offer_id"]),
                PREFIXES,
            )
            joined = self._joined_to_flats(lookup_pairs, *side_lookups)
            stats_only_pairs = self._pack_lists(
                self.statistics.fill(stats_only_pairs, PREFIXES), PREFIXES
            )
            pairs = self.split.label(stats_only_pairs).unionByName(joined)

        columns = list(TIME_COLUMNS)
        for prefix in PREFIXES:
            columns += [
                prefix + name
                for name in ("offer_id", *self._kept)
                if name not in self._lists
            ]
            columns += [
                flag.alias(name)
                for attribute in self._lists
                for name, flag in unpack_flags(prefix, attribute).items()
            ]
        return pairs.select(*columns, "split")

    def baseline_pairs(self, *splits: str) -> DataFrame:
        """Return the filled pairs with object-to-analog differences for the attributes that the policy keeps."""
        pairs = self.filled_pairs(*splits)
        diff_columns = [
            diff.alias(name)
            for name, diff in difference_columns().items()
            if name.removesuffix("_diff") in self._kept
        ]
        return pairs.select(*pairs.columns[:-1], *diff_columns, "split")

    def training_pairs(self, *splits: str) -> DataFrame:
        """Return the filled pairs without time columns, adding the price ratio as ``label``."""
        pairs = self.filled_pairs(*splits).drop(*TIME_COLUMNS)
        return pairs.select(*pairs.columns[:-1], price_ratio().alias("label"), "split")

    def _joined_to_flats(
        self,
        df: DataFrame,
        object_lookup: Lookup,
        analog_lookup: Lookup,
        splits: Sequence[str] = (),
    ) -> DataFrame:
        pairs = self._pack_lists(df, PREFIXES)
        objects = self.split.objects
        pair_columns, split_expr = pairs.columns, "split"
        if splits:
            in_splits = F.col("split").isin(*splits)
            pairs = self.split.label(pairs).filter(in_splits)
            objects = objects.filter(in_splits)
        elif object_lookup.is_small or self.split.is_small:
            pairs = self.split.label(pairs)
        else:
            # Add the split to the flat lookup so that both are joined in a single shuffle by object.
            labels = objects.selectExpr("a_offer_id AS offer_id", "split")
            object_lookup = Lookup(
                object_lookup.table.join(labels, "offer_id"), "offer_id"
            )
            split_expr = "_flat_split AS split"

        def backfill(joined: DataFrame, prefix: str, label_expr: str) -> DataFrame:
            fill_exprs = {
                prefix
                + name: f"coalesce({prefix}{name}, _flat_{name}) AS {prefix}{name}"
                for name in self._kept
            }
            return joined.selectExpr(
                *[fill_exprs.get(column, column) for column in pair_columns], label_expr
            )

        pairs = backfill(
            object_lookup.attach(pairs, ["a_offer_id"], "_flat_", objects, "n_rows"),
            OBJECT,
            split_expr,
        )
        return backfill(
            analog_lookup.attach(pairs, ["b_offer_id"], "_flat_", df), ANALOG, "split"
        )

    def _set_borrowing_apart(self) -> tuple[DataFrame, DataFrame]:
        """Split the pairs into those fillable from the statistics alone and those that may need the flat lookup.

        A value missing from a pair is usually missing from its listing too, so both fill methods tend to agree. They
        are compared on each distinct state of a listing.
        """

        def null_pattern_key(prefix: str = "") -> Column:
            return F.xxhash64(
                prefix + "offer_id", F.expr(presence_bitmask_sql(self._kept, prefix))
            )

        states = self._states.withColumns(
            {
                "_key": null_pattern_key(),
                "_present": F.expr(presence_bitmask_sql(self._kept)),
            }
        )
        incomplete_states = states.filter(F.bit_count("_present") < len(self._kept))
        filled = self._pack_lists(self.statistics.fill(incomplete_states), [""])
        was_null = {
            name: f"getbit(_present, {bit}) = 0" for bit, name in enumerate(self._kept)
        }
        # Only imputed values are compared, so null out the rest to reduce shuffle size.
        imputed_exprs = [
            f"if({was_null[name]}, {name}, NULL) AS {name}" for name in self._kept
        ]
        imputed = filled.selectExpr("offer_id", "_key", "_present", *imputed_exprs)
        joined = self._flats.attach(
            imputed, prefix="_flat_", key_source=incomplete_states
        )
        mismatch_conditions = [
            f"{was_null[name]} AND NOT {name} <=> _flat_{name}" for name in self._kept
        ]
        mismatch_filter = HashFilter(
            joined.filter(" OR ".join(mismatch_conditions)), F.col("_key")
        )
        return mismatch_filter.divide(self._pairs, *map(null_pattern_key, PREFIXES))

    def _pack_lists(self, df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
        return df.withColumns(
            {
                side + name: pack_flags(side, name)
                for side in prefixes
                for name in self._lists
            }
        )


def baseline_pairs(
    pairs: DataFrame, policy: FillPolicy = BASELINE_POLICY, caps: Caps = NO_CAPS
) -> DataFrame:
    """Build the input for the analog-average baseline."""
    return Preparation(pairs, policy, caps).baseline_pairs()


def training_pairs(
    pairs: DataFrame, policy: FillPolicy = CORRECTIONS_POLICY, caps: Caps = NO_CAPS
) -> DataFrame:
    """Build the input for the corrections model."""
    return Preparation(pairs, policy, caps).training_pairs()


def presence_bitmask_sql(attributes: Sequence[str], prefix: str = "") -> str:
    """Return SQL for a bitmask with one bit per attribute, set if the attribute is not null."""
    return " | ".join(
        f"if({prefix}{name} IS NULL, 0L, {1 << bit}L)"
        for bit, name in enumerate(attributes)
    )


def audit_backfill(pairs: DataFrame, policy: FillPolicy = BASELINE_POLICY) -> DataFrame:
    """Count pair rows per side and attribute by value source: the row itself, its listing, the policy, or still null.

    Only the null pattern matters, so each side is reduced to a presence bitmask and aggregated before the join.
    """
    attributes = policy.kept
    flats, statistics = fit_flats(pairs, policy, attributes)
    filled = statistics.fill(
        flats.withColumn("in_listing", F.expr(presence_bitmask_sql(attributes)))
    )
    presence_lookup = Lookup(
        filled.selectExpr(
            "offer_id", "in_listing", f"{presence_bitmask_sql(attributes)} AS in_policy"
        ),
        "offer_id",
    )
    stack_args = ", ".join(
        f"'{side}', {prefix}offer_id, {presence_bitmask_sql(attributes, prefix)}"
        for side, prefix in SIDES.items()
    )
    unpivoted = pairs.selectExpr(f"stack(2, {stack_args}) AS (side, offer_id, in_row)")
    listing_counts = checkpoint(unpivoted.groupBy("side", "offer_id", "in_row").count())
    pattern_counts = (
        presence_lookup.attach(listing_counts)
        .groupBy("side", "in_row", "in_listing", "in_policy")
        .agg(F.sum("count").alias("n"))
    )

    count_columns = ["n_present", "n_from_listing", "n_from_policy", "n_still_null"]
    source_index = F.expr(
        "CASE 1 WHEN getbit(in_row, bit) THEN 0 WHEN getbit(in_listing, bit) THEN 1 "
        "WHEN getbit(in_policy, bit) THEN 2 ELSE 3 END"
    )
    audit = (
        pattern_counts.select(
            "*", F.posexplode(F.lit(attributes)).alias("bit", "attribute_name")
        )
        .groupBy("side", "attribute_name")
        .agg(
            *[
                F.sum(F.when(source_index == index, F.col("n"))).alias(name)
                for index, name in enumerate(count_columns)
            ]
        )
    )
    return fill_missing_grid_rows(
        audit, {"side": list(SIDES), "attribute_name": attributes}, zeros=count_columns
    )
