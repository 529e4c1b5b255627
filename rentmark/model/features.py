"""Feature selection and encoding for the model."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmark.concurrency import map_concurrently
from rentmark.operators.skew import Lookup
from rentmark.schema import ANALOG, OBJECT, RAW_OBJECT_PRICE, TIME_COLUMNS
from rentmark.sources.scratch import checkpoint

# Columns that identify a row or leak its label.
NON_FEATURES = frozenset(
    {
        "a_offer_id",
        "b_offer_id",
        "file_id",
        "line_no",
        "split",
        "delivered_at",
        *TIME_COLUMNS,
    }
    | {RAW_OBJECT_PRICE, "a_price", "b_price", "price_coeff", "price_diff", "label"}
)
# Also catches renamed or derived versions of these columns, in case a caller adds any to the training table.
_LEAKAGE_NAME_PATTERN = re.compile("offer_id|price|target|label")

# The label is a ratio, and a tree needs many splits to approximate one from its operands. These attributes are
# therefore also added as contrast features: object / analog for sizes, and object - analog for the rest.
RATIO_CONTRASTS = ("area_total", "living_area", "kitchen_area", "deposit")
DIFFERENCE_CONTRASTS = (
    "quality",
    "rooms",
    "floor",
    "flat_class_mean",
    "built_year_fillna_sim_low",
)

# The trees do not handle nulls. A sentinel below all other values lets a single split isolate them.
MISSING_SENTINEL = "-1e30D"

_PROBE_ROWS = 2_000

FOLDS = 5
# Shrink each category's mean towards 0, as if it had this many additional rows with a target of 0.
SMOOTHING_ROWS = 20
_ENCODING_COLUMNS = ("all_folds", *[f"without_fold_{fold}" for fold in range(FOLDS)])


@dataclass(frozen=True)
class FeatureSet:
    """The model's feature columns and their categorical subset."""

    names: tuple[str, ...]
    categories: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if leaking_cols := [
            name
            for name in self.names
            if name in NON_FEATURES or _LEAKAGE_NAME_PATTERN.search(name)
        ]:
            raise ValueError(
                f"these columns identify a row or reveal its label, and cannot be features: {leaking_cols}"
            )

    @classmethod
    def of(cls, df: DataFrame) -> "FeatureSet":
        """Build a feature set from all usable columns of a training table. String columns are categorical."""
        dtypes = {name: dtype for name, dtype in df.dtypes if name not in NON_FEATURES}
        return cls(
            tuple(dtypes),
            tuple(name for name, dtype in dtypes.items() if dtype == "string"),
        )

    def without(self, excluded: Collection[str]) -> "FeatureSet":
        """Return a copy without the given features."""
        return FeatureSet(
            tuple(name for name in self.names if name not in excluded),
            tuple(name for name in self.categories if name not in excluded),
        )

    def inputs(
        self, overrides: Mapping[str, str] | None = None
    ) -> dict[str, tuple[str, ...]]:
        """Map each SQL expression in the feature vector to the features it is derived from.

        ``overrides`` maps feature names to SQL expressions to use in place of their columns.
        """
        sql = {name: f"`{name}`" for name in self.names} | dict(overrides or {})
        sources_by_expr = {sql[name]: (name,) for name in self.names}
        for attribute in (*RATIO_CONTRASTS, *DIFFERENCE_CONTRASTS):
            object_col = OBJECT + attribute
            analog_col = ANALOG + attribute
            if object_col in self.names and analog_col in self.names:
                template = (
                    "try_divide({}, {})"
                    if attribute in RATIO_CONTRASTS
                    else "double({}) - {}"
                )
                sources_by_expr[template.format(sql[object_col], sql[analog_col])] = (
                    object_col,
                    analog_col,
                )
        return sources_by_expr

    def values(self, indices: Collection[int] | None = None) -> Column:
        """Return an encoded row's feature vector as an array. If ``indices`` is given, all other elements are 0."""
        return build_feature_array(
            sql if indices is None or index in indices else "0"
            for index, sql in enumerate(self.inputs())
        )


def find_constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the given columns that have the same value in every row. Null counts as a value.

    Most columns vary within the first few rows, so only the remaining candidates need a full scan.
    """
    probe_rows = df.select(*[F.xxhash64(f"`{name}`") for name in columns]).take(
        _PROBE_ROWS
    )
    candidates = [
        name
        for index, name in enumerate(columns)
        if len({row[index] for row in probe_rows}) < 2
    ]
    if not candidates:
        return []
    varying_flags = df.selectExpr(
        *[f"min(xxhash64(`{name}`)) < max(xxhash64(`{name}`))" for name in candidates]
    ).first()
    return [
        name for name, is_varying in zip(candidates, varying_flags) if not is_varying
    ]


def build_feature_array(exprs: Iterable[str]) -> Column:
    """Build the feature array from SQL expressions, replacing nulls with ``MISSING_SENTINEL``.

    Values are rounded to single precision so that floating-point noise in fitted means cannot change the trees.
    """
    values = ", ".join(f"coalesce(float({expr}), {MISSING_SENTINEL})" for expr in exprs)
    return F.expr(f"array({values or MISSING_SENTINEL})")


def expand_compact_inputs(col_name: str) -> Column:
    """Convert a column produced by :meth:`CategoryEncoder.compact_inputs` to the model's feature vector.

    Spark interprets lambdas element by element, so arrays without nulls use a plain cast instead. ``array_contains``
    can only be false for those arrays: with a null element, it returns true or null.
    """
    has_no_nulls = F.expr(f"NOT array_contains({col_name}, float('NaN'))")
    filled = F.expr(
        f"transform({col_name}, input -> coalesce(input, {MISSING_SENTINEL}))"
    )
    return F.when(has_no_nulls, F.col(col_name).cast("array<double>")).otherwise(filled)


class CategoryEncoder:
    """Target encoder: replaces each category with the smoothed mean of a zero-centred target (Micci-Barreca, 2001).

    Building cardinality grows with the data, so the means are kept as tables and joined. Null and unseen values get 0.
    """

    def __init__(self, means: Mapping[str, Lookup]):
        self._means = means

    @classmethod
    def fit(
        cls, train_df: DataFrame, categorical_cols: Sequence[str], target: Column
    ) -> "CategoryEncoder":
        """Compute the target means over all training rows, and the out-of-fold means for each fold of objects."""
        if not categorical_cols:
            return cls({})
        # Use decimals so that sums are exact and independent of row order.
        targets_df = train_df.select(
            *categorical_cols,
            _fold_column(),
            target.cast("decimal(16, 9)").alias("target"),
        )
        unpivoted_df = targets_df.unpivot(
            ["fold", "target"], list(categorical_cols), "name", "category"
        ).filter("category IS NOT NULL")
        fold_stats_df = unpivoted_df.groupBy("name", "category", "fold").agg(
            F.sum("target").alias("total"), F.count("*").alias("n")
        )
        fold_filters = ["true", *[f"fold != {fold}" for fold in range(FOLDS)]]
        mean_cols = [
            F.expr(
                f"double(sum(if({fold_filter}, total, 0))) / (sum(if({fold_filter}, n, 0)) + {SMOOTHING_ROWS}) AS {column}"
            )
            for column, fold_filter in zip(_ENCODING_COLUMNS, fold_filters)
        ]
        means_df = checkpoint(fold_stats_df.groupBy("name", "category").agg(*mean_cols))

        def build_lookup(name: str) -> Lookup:
            return Lookup(
                means_df.filter(F.col("name") == name).drop("name"),
                "category",
                stored=True,
            )

        return cls(
            dict(
                zip(
                    categorical_cols,
                    map_concurrently(
                        train_df.sparkSession, build_lookup, categorical_cols
                    ),
                )
            )
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, categorical_cols: Sequence[str]
    ) -> "CategoryEncoder":
        """Load the means written by :meth:`save`."""
        reader = spark.read.schema(
            ", ".join(
                ["category string", *[f"{name} double" for name in _ENCODING_COLUMNS]]
            )
        )
        return cls(
            {
                name: Lookup(
                    reader.parquet(f"{folder}/{name}"), "category", stored=True
                )
                for name in categorical_cols
            }
        )

    def save(self, folder: str) -> None:
        """Write one table of means per categorical column."""
        for name, lookup in self._means.items():
            lookup.table.write.parquet(f"{folder}/{name}")

    def only(self, categorical_cols: Sequence[str]) -> "CategoryEncoder":
        """Return an encoder restricted to the given categorical columns."""
        return CategoryEncoder({name: self._means[name] for name in categorical_cols})

    def encode(self, df: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Replace the categorical columns with their target encodings.

        Training rows must be encoded ``out_of_fold``, or an object's own labels would leak into its features.
        """
        mean_cols = [f"_mean_{name}" for name in _ENCODING_COLUMNS]
        mean = (
            F.array(*mean_cols[1:])[_fold_column()]
            if out_of_fold
            else F.col(mean_cols[0])
        )
        encoded_df = df
        for name, lookup in self._means.items():
            encoded_df = lookup.attach(encoded_df, [name], "_mean_", key_source=df)
            encoded_df = encoded_df.withColumn(name, F.coalesce(mean, F.lit(0.0))).drop(
                *mean_cols
            )
        return encoded_df

    def compact_inputs(
        self, df: DataFrame, features: FeatureSet, out_of_fold: bool = False
    ) -> DataFrame:
        """Return each row's ``label`` and its feature vector as a ``floats`` array, with missing values left null.

        A float array is half the size of separate columns or doubles. Numeric features are packed before the
        categorical lookups are joined.
        """
        packed_cols = []
        subarrays = []
        unpacked_cols = set()
        inputs = features.inputs()
        for is_numeric, group in groupby(
            inputs, lambda expr: set(inputs[expr]).isdisjoint(features.categories)
        ):
            exprs = list(group)
            subarray = F.array(*[F.expr(f"float({expr})") for expr in exprs])
            if is_numeric:
                packed_cols.append(
                    subarray.alias(name := f"_numbers_{len(packed_cols)}")
                )
                subarray = F.col(name)
            else:
                unpacked_cols.update(*map(inputs.get, exprs))
            subarrays.append(subarray)
        encoded_df = self.encode(
            df.select("a_offer_id", "label", *sorted(unpacked_cols), *packed_cols),
            out_of_fold,
        )
        return encoded_df.select(
            "label",
            (F.concat(*subarrays) if subarrays else F.expr("array(float(NULL))")).alias(
                "floats"
            ),
        )


def _fold_column() -> Column:
    return F.expr(f"int(pmod(xxhash64(a_offer_id), {FOLDS})) AS fold")
