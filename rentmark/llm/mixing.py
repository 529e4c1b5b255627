"""Sample a corpus to match target token shares per domain and source, using only Spark SQL.

Each document belongs to exactly one source and is weighted across domains by the classifier's posteriors. Per-document
sampling rates minimise the sum of ``(expected - target)^2 / natural`` token counts over all domains and sources.
They are fitted by projected gradient descent, where each step is one aggregation over a narrow table of all documents.
Source cardinality can be as high as the number of web hosts, so source totals stay in a DataFrame. Only the totals of
the few domains are collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.llm.domains import DomainClassifier
from rentmark.llm.tables import (
    materialize_lookup,
    lookup_from_stored,
    deterministic_uniform,
)
from rentmark.sources.scratch import checkpoint_to_parquet
from rentmark.sources.tables import create_small_df

# After scaling by the natural totals, domains and sources each add at most 1 to the curvature, so any step size below 1
# converges. This value converges fastest when the posteriors are sharply peaked.
_STEP_SIZE = 2 / 3
_CHECKPOINT_INTERVAL = 8
_STALL_THRESHOLD = 0.995
# Null-safe join key: an equi-join on the raw column would never match a null source.
_SOURCE_KEY = "coalesce('=' || source, '') AS source_key"


@dataclass(frozen=True)
class TargetShares:
    """Target token shares by group name. Unlisted groups split the remainder in proportion to ``size ** power``.

    A power of 1 preserves their proportions and 0 weights them equally. Groups with no tokens get a share of zero, and
    the shares are normalised to sum to 1.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    power: float = 1.0

    def __post_init__(self) -> None:
        if any(share < 0 for share in self.shares.values()):
            raise ValueError("a target share cannot be negative")

    def allot(self, groups: DataFrame, budget: float) -> DataFrame:
        """Allocate ``budget`` as ``target_tokens`` across materialized groups with ``name`` and ``natural_tokens``."""
        natural_tokens = F.col("natural_tokens")
        share_cases = [
            F.when(F.col("name").eqNullSafe(name), float(share))
            for name, share in self.shares.items()
        ]
        requested_share = F.coalesce(*share_cases, F.lit(None).cast("double"))
        listed_share = F.when(
            (natural_tokens > 0) & requested_share.isNotNull(), requested_share
        ).otherwise(0.0)
        unlisted_weight = F.when(
            (natural_tokens > 0) & requested_share.isNull(), natural_tokens**self.power
        ).otherwise(0.0)
        listed_total, unlisted_total = (
            total or 0.0
            for total in groups.agg(F.sum(listed_share), F.sum(unlisted_weight)).first()
        )
        remainder = max(1 - listed_total, 0.0) if unlisted_total else 0.0
        share = (listed_share + remainder * unlisted_weight / (unlisted_total or 1)) / (
            listed_total + remainder or 1
        )
        return groups.withColumn("target_tokens", budget * share)


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``budget_share`` of the corpus's tokens, with per-document rates capped at ``max_rate``."""

    domains: TargetShares = TargetShares()
    sources: TargetShares = TargetShares()
    budget_share: float = 1.0
    max_rate: float = 4.0
    # Fitting stops when every group is within this tolerance of its target, when the loss stalls, or after max_steps.
    tolerance: float = 0.005
    max_steps: int = 100
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: per-document ``rates``, and ``groups`` with their natural, target and expected token counts."""

    rates: DataFrame
    groups: DataFrame

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` repeated ``n_copies`` times, with all its columns."""
        copy_counts = materialize_lookup(
            self.rates.filter("n_copies > 0").select("doc_id", "n_copies"), "doc_id"
        )
        rows = copy_counts.attach(
            docs.select("doc_id", F.struct("*").alias("row"))
        ).filter("n_copies > 0")
        return rows.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "n_copies"))
        ).select("row.*")


def _aggregate_by_source(
    members: DataFrame, n_domains: int, *extra_group_cols: str
) -> DataFrame:
    """Aggregate ``n_docs``, ``expected_tokens`` at the current rates and their ``in_domains`` breakdown by source."""
    expected_tokens = F.col("rate") * F.col("n_tokens")
    domain_tokens = F.array(
        *[
            F.sum(expected_tokens * F.col("posteriors")[domain])
            for domain in range(n_domains)
        ]
    )
    totals = members.groupBy(
        "source_key", F.col("source").alias("name"), *extra_group_cols
    ).agg(
        F.count("*").alias("n_docs"),
        F.sum(expected_tokens).alias("expected_tokens"),
        domain_tokens.cast("array<double>").alias("in_domains"),
    )
    return checkpoint_to_parquet(totals)


def _domain_total_columns(n_domains: int) -> list[Column]:
    return [
        F.expr(f"coalesce(sum(in_domains[{domain}]), 0D)")
        for domain in range(n_domains)
    ]


class _DescentState:
    """Gradient descent state: ``members`` with their current rates, the ``loss`` and the ``on_target`` flag."""

    def __init__(
        self, members: DataFrame, domains: tuple[str, ...], config: MixtureConfig
    ):
        self._spark = members.sparkSession
        self._domains = domains
        self._recipe = config
        self._n_steps = 0
        members = members.selectExpr("*", _SOURCE_KEY, "1D AS rate")
        sources = _aggregate_by_source(members, len(domains)).withColumnRenamed(
            "expected_tokens", "natural_tokens"
        )
        n_tokens, *natural_tokens = sources.agg(
            F.sum("natural_tokens"), *_domain_total_columns(len(domains))
        ).first()
        budget = config.budget_share * (n_tokens or 0.0)

        domain_totals = create_small_df(
            self._spark,
            zip(domains, natural_tokens),
            "name string, natural_tokens double",
        )
        domain_targets = dict(
            config.domains.allot(domain_totals, budget)
            .select("name", "target_tokens")
            .collect()
        )
        self._natural = np.array(natural_tokens)
        self._target = np.array([domain_targets[name] for name in domains])

        source_targets = config.sources.allot(sources, budget).select(
            "source_key", "natural_tokens", "target_tokens"
        )
        members = lookup_from_stored(source_targets, "source_key").attach(
            members, key_source=sources, weight="n_docs"
        )
        self._move_to(
            checkpoint_to_parquet(
                members.withColumn(
                    "rate", F.lit(float(min(config.budget_share, config.max_rate)))
                )
            )
        )

    def _move_to(self, members: DataFrame) -> None:
        n_domains = len(self._domains)
        tolerance = self._recipe.tolerance
        source_error = F.col("expected_tokens") - F.col("target_tokens")
        totals = _aggregate_by_source(
            members, n_domains, "natural_tokens", "target_tokens"
        )
        self._sources = totals.withColumn(
            "excess", source_error / F.greatest("natural_tokens", F.lit(1.0))
        )
        source_loss, n_sources_off_target, *expected_tokens = self._sources.agg(
            F.sum(F.col("excess") * source_error),
            F.count_if(F.abs(source_error) > 0.5 + tolerance * F.col("target_tokens")),
            *_domain_total_columns(n_domains),
        ).first()

        self.members, self._expected = members, np.array(expected_tokens)
        self._excess = (self._expected - self._target) / np.maximum(self._natural, 1)
        self.loss = (source_loss or 0.0) + self._excess @ (
            self._expected - self._target
        )
        self.on_target = not n_sources_off_target and np.allclose(
            self._expected, self._target, rtol=tolerance, atol=0.5
        )

    def step(self) -> None:
        """Apply one gradient step to each document's rate and clip the result to ``[0, max_rate]``."""
        # Round so that the rates do not depend on Spark's floating-point summation order.
        domain_terms = [
            f"posteriors[{domain}] * {_STEP_SIZE * excess:.9f}D"
            for domain, excess in enumerate(self._excess)
        ]
        source_updates = self._sources.select(
            "source_key", F.round(_STEP_SIZE * F.col("excess"), 9).alias("move")
        )
        lookup = lookup_from_stored(source_updates, "source_key")
        unclipped_rate = F.col("rate") - F.expr(" + ".join([*domain_terms, "move"]))
        rate = F.least(
            F.greatest(unclipped_rate, F.lit(0.0)), F.lit(float(self._recipe.max_rate))
        )
        members = lookup.attach(
            self.members, key_source=self._sources, weight="n_docs", row_id="doc_id"
        )
        members = members.withColumn("rate", rate).drop("move")
        # Broadcast joins are cheap to recompute. Shuffle joins are not, so checkpoint those after every step.
        self._n_steps += 1
        self._move_to(
            members
            if lookup.is_small and self._n_steps % _CHECKPOINT_INTERVAL
            else checkpoint_to_parquet(members)
        )

    def groups(self) -> DataFrame:
        """Return the natural, target and expected token counts for every domain and source."""
        rows = zip(
            self._domains,
            self._natural.tolist(),
            self._target.tolist(),
            self._expected.tolist(),
        )
        schema = "name string, natural_tokens double, target_tokens double, expected_tokens double"
        domains = create_small_df(self._spark, rows, schema)
        sources = self._sources.selectExpr("'source' AS kind", *domains.columns)
        return domains.selectExpr("'domain' AS kind", "*").unionByName(sources)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig = MixtureConfig(),
) -> Mixture:
    """Fit sampling rates for documents with a ``source`` column of any cardinality. Tokens are counted as words.

    ``rates`` contains ``doc_id``, ``source``, ``n_tokens``, the most likely ``domain`` (the first on a tie) and its
    ``posterior``, the ``rate``, and ``n_copies`` (the rate after seeded stochastic rounding). Conflicting targets are
    met as closely as possible, and ``groups`` reports the result.

    Null sources are treated as a single source. A null or empty text has no tokens and gets the rate of an average text
    from its source. Rows with a null id are dropped. Rows that share an id are treated as one document with their
    combined token count, and are sampled together.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull()).selectExpr(
        "doc_id", "string(source) AS source", "text"
    )
    state = _DescentState(
        checkpoint_to_parquet(classifier.posteriors(valid_docs)),
        classifier.domains,
        config,
    )
    previous_loss = np.inf
    for _ in range(config.max_steps):
        if state.on_target or state.loss > _STALL_THRESHOLD * previous_loss:
            break
        previous_loss = state.loss
        state.step()

    max_posterior = F.array_max("posteriors")
    top_domain_index = (F.array_position("posteriors", max_posterior) - 1).cast("int")
    rates = state.members.select(
        "doc_id",
        "source",
        "n_tokens",
        F.get(
            F.lit(list(classifier.domains)).cast("array<string>"), top_domain_index
        ).alias("domain"),
        max_posterior.alias("posterior"),
        "rate",
        F.floor(
            F.col("rate") + deterministic_uniform("doc_id", F.lit(config.seed))
        ).alias("n_copies"),
    )
    return Mixture(rates, state.groups())
