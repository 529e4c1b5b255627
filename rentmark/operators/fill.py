"""Missing value imputation: fit a fill policy on deduplicated flats and apply it to flats or pairs."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmark.concurrency import run_concurrently
from rentmark.operators.fill_policy import (
    GROUP_FILLED_ATTRIBUTE,
    GROUP_KEY,
    FillPolicy,
    FillRule,
)
from rentmark.operators.quantiles import (
    unpivot_attributes,
    quantile,
    rank_values,
    value_counts,
)
from rentmark.operators.skew import Lookup
from rentmark.schema import ATTRIBUTE_TYPES
from rentmark.sources import store
from rentmark.sources.tables import collect_small, create_small_df

_STATISTICS_SCHEMA = "attribute_name string, wall_material double, method string, fill_value double, fill_text string, n_missing bigint"


def _compute_statistic(values: DataFrame, key: str, statistic: str) -> DataFrame:
    """Compute the mean, median or mode of ``value, text`` rows per key, returned in the same columns."""
    if statistic == "mode":
        counts = value_counts(
            values.filter("value IS NOT NULL OR text IS NOT NULL"), key, "value", "text"
        )
        modes = counts.groupBy(key).agg(
            F.expr("min(struct(-n, value, text)) AS commonest")
        )
        return modes.select(key, "commonest.value", "commonest.text")
    if statistic == "median":
        numeric_stats = (
            rank_values(values, [key]).groupBy(key).agg(quantile(0.5).alias("value"))
        )
    else:
        numeric_stats = values.groupBy(key).agg(F.avg("value").alias("value"))
    return numeric_stats.selectExpr(key, "value", "string(NULL) AS text")


def fit_rules(flats: DataFrame, rules: Collection[FillRule]) -> list[dict]:
    """Compute each rule's ``fill_value`` or ``fill_text`` and the null count of its attribute.

    ``flats`` should be checkpointed. At most five values per attribute are collected, regardless of the rule count.
    """

    def get_attributes(method: str) -> list[str]:
        return sorted({rule.attribute for rule in rules if rule.method == method})

    def compute_simple_stats() -> dict:
        aggs = {
            (name, "gaps"): f"count(*) - count({name})"
            for name in flats.columns
            if name in ATTRIBUTE_TYPES
        }
        aggs |= {(name, "mean"): f"avg({name})" for name in get_attributes("mean")}
        aggs |= {
            (name, "ratio"): f"avg(try_divide({name}, area_total))"
            for name in get_attributes("ratio")
        }
        return dict(zip(aggs, flats.selectExpr(*aggs.values()).first()))

    def compute_from_counts(statistic: str) -> dict:
        types = {name: ATTRIBUTE_TYPES[name] for name in get_attributes(statistic)}
        rows = (
            _compute_statistic(
                unpivot_attributes(flats, types), "attribute_name", statistic
            ).collect()
            if types
            else []
        )
        return {
            (name, statistic): value if text is None else text
            for name, value, text in rows
        }

    simple_stats, medians, modes = run_concurrently(
        flats.sparkSession,
        compute_simple_stats,
        lambda: compute_from_counts("median"),
        lambda: compute_from_counts("mode"),
    )
    stats = simple_stats | medians | modes

    def build_record(rule: FillRule) -> dict:
        value = (
            rule.argument
            if rule.method == "constant"
            else stats.get((rule.attribute, rule.method))
        )
        return {
            "attribute_name": rule.attribute,
            "method": rule.method,
            "fill_value": None if isinstance(value, str) else value,
            "fill_text": value if isinstance(value, str) else None,
            "n_missing": stats.get((rule.attribute, "gaps")),
        }

    return [build_record(rule) for rule in rules]


def fit_policy_table(flats: DataFrame, policies: DataFrame) -> DataFrame:
    """Validate and fit all policies in a table. Statistics shared between policies are computed once."""
    policy_rows = collect_small(policies, "rows of fill policies")
    stats = fit_rules(
        flats,
        [
            FillRule.parse(entry.attribute_name, entry.treatment)
            for entry in policy_rows
        ],
    )
    return create_small_df(
        flats.sparkSession,
        [
            {**row.asDict(), **stat, "fill_number": stat["fill_value"]}
            for row, stat in zip(policy_rows, stats)
        ],
        "policy_name string, attribute_name string, method string, fill_number double, fill_text string, "
        "n_missing bigint",
    )


class FillStatistics:
    """A fitted fill policy. Global statistics are held as scalars, per-wall-material ones as a lookup table."""

    def __init__(
        self,
        spark: SparkSession,
        global_stats: Sequence[dict],
        wall_stats: Lookup | None = None,
    ):
        self._spark = spark
        self._singles = global_stats
        self._per_wall = wall_stats

    @classmethod
    def fit(
        cls,
        flats: DataFrame,
        policy: FillPolicy,
        fitted_stats: Mapping[FillRule, dict] | None = None,
    ) -> "FillStatistics":
        """Fit on checkpointed, deduplicated flats, so that a listing counts once even if it is in many pairs.

        Pass precomputed :func:`fit_rules` results as ``fitted_stats`` to reuse them across policies.
        """
        spark = flats.sparkSession
        rules = [rule for rule in policy.rules if rule.fills and rule.method != "group"]
        global_stats = (
            fit_rules(flats, rules)
            if fitted_stats is None
            else [fitted_stats[rule] for rule in rules]
        )
        group_rule = next(
            (rule for rule in policy.rules if rule.method == "group"), None
        )
        if group_rule is None:
            return cls(spark, global_stats)

        values = (
            cls(spark, global_stats)
            .fill(flats.select(GROUP_KEY, GROUP_FILLED_ATTRIBUTE))
            .selectExpr(
                f"{GROUP_KEY} AS wall_material",
                f"{GROUP_FILLED_ATTRIBUTE} AS value",
                "string(NULL) AS text",
            )
            .filter("wall_material IS NOT NULL")
        )
        null_counts = values.groupBy("wall_material").agg(
            F.expr("count_if(value IS NULL) AS n_missing")
        )
        wall_stats = null_counts.join(
            _compute_statistic(values, "wall_material", group_rule.argument),
            "wall_material",
            "left",
        )
        wall_stats = wall_stats.selectExpr(
            "wall_material", "value AS fill_value", "n_missing"
        )
        return cls(spark, global_stats, Lookup(wall_stats, "wall_material"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FillStatistics":
        """Load statistics written by :meth:`save`."""
        table = store.load(spark, path)
        global_stats = [
            row.asDict()
            for row in collect_small(
                table.filter("method != 'group'"), "fill statistics"
            )
        ]
        wall_stats = table.filter("method = 'group'").select(
            "wall_material", "fill_value", "n_missing"
        )
        return cls(
            spark, global_stats, Lookup(wall_stats, "wall_material", stored=True)
        )

    def save(self, path: str) -> DataFrame:
        """Save the statistics as a table and return it."""
        table = create_small_df(self._spark, self._singles, _STATISTICS_SCHEMA)
        if self._per_wall is not None:
            labels = {
                "attribute_name": F.lit(GROUP_FILLED_ATTRIBUTE),
                "method": F.lit("group"),
            }
            table = table.unionByName(
                self._per_wall.table.withColumns(labels), allowMissingColumns=True
            )
        return store.save(table, path)

    def fill(self, df: DataFrame, prefixes: Sequence[str] = ("",)) -> DataFrame:
        """Impute nulls in the fitted attributes present in ``df``, for each prefix. Non-null values are unchanged.

        Ratio and group fills run last because they depend on the row's imputed total area and wall material.
        """
        columns, filled = df.columns, df
        for is_ratio_pass in (False, True):
            filled = filled.withColumns(
                {
                    column: F.coalesce(column, _fill_value(stat, prefix))
                    for prefix in prefixes
                    for stat in self._singles
                    if (stat["method"] == "ratio") == is_ratio_pass
                    if (column := prefix + stat["attribute_name"]) in columns
                }
            )
        result = filled
        for prefix in prefixes:
            column, join_key = prefix + GROUP_FILLED_ATTRIBUTE, prefix + GROUP_KEY
            if self._per_wall is not None and column in columns:
                result = self._per_wall.attach(
                    result, [join_key], "_wall_", key_source=filled
                )
                result = result.withColumn(
                    column, F.coalesce(column, "_wall_fill_value")
                ).selectExpr(*columns)
        return result


def _fill_value(stat: dict, prefix: str) -> Column:
    dtype = ATTRIBUTE_TYPES[stat["attribute_name"]]
    value = stat["fill_value"]
    if dtype == "string":
        return F.lit(stat["fill_text"])
    if stat["method"] == "ratio":
        return F.col(prefix + "area_total") * value
    # A fractional fill value widens an integer attribute to double to avoid truncation.
    is_integral = stat["method"] not in ("mean", "median") and (
        value is None or value.is_integer()
    )
    return F.lit(value).cast(dtype if is_integral else "double")
