import random
import re
from collections import Counter

import numpy as np
import pytest

from rentmark.llm.domains import fit_domain_classifier
from rentmark.llm.mixing import MixtureConfig, TargetShares, fit_mixture
from rentmark.sources.tables import create_small_df
from tests.llm.corpora import documents, random_text
from tests.support import LARGE_SCALE_CONF, get_physical_plan, settings

LABEL_SCHEMA = "doc_id bigint, domain string"
SYLLABLES = {
    "code": ["if", "do", "var"],
    "law": ["lex", "jus", "act"],
    "news": ["to", "day", "now"],
}


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, source, true domain) rows, heavily skewed toward news and one source."""
    rng = random.Random(1)
    domains = rng.choices(list(SYLLABLES), [2, 1, 7], k=900)
    sources = rng.choices(["big", "small", None], [6, 2, 2], k=900)
    texts = [
        random_text(rng, rng.randint(30, 90), SYLLABLES[domain]) for domain in domains
    ]
    return list(zip(range(900), texts, sources, domains))


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels = [
        *[(doc_id, domain) for doc_id, *_, domain in corpus[:200]],
        (None, "code"),
        (0, None),
    ]
    return fit_domain_classifier(
        documents(spark, corpus), create_small_df(spark, labels, LABEL_SCHEMA)
    )


def test_remaining_budget_is_allocated_to_groups_without_explicit_shares(spark):
    groups_df = create_small_df(
        spark,
        zip("abcd", [900.0, 400.0, 100.0, 0.0]),
        "name string, natural_tokens double",
    )

    def allocate_shares(targets):
        return [
            group.target_tokens
            for group in sorted(targets.allot(groups_df, 1.0).collect())
        ]

    assert allocate_shares(
        TargetShares({"a": 0.4, "d": 0.3}, power=0.5)
    ) == pytest.approx([0.4, 0.4, 0.2, 0])
    assert allocate_shares(TargetShares({"a": 3, "b": 1})) == pytest.approx(
        [0.75, 0.25, 0, 0]
    )
    assert allocate_shares(TargetShares(power=0)) == pytest.approx(
        [1 / 3, 1 / 3, 1 / 3, 0]
    )


def test_mixed_and_empty_texts_get_soft_posteriors(spark, classifier):
    rows = [(0, "if do var if\nlex jus\tact lex"), (1, None), (2, "lex jus " * 200_000)]
    mixed_row, empty_row, long_row = (
        classifier.posteriors(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (mixed_row.n_tokens, empty_row.n_tokens, long_row.n_tokens) == (
        8,
        0,
        400_000,
    )
    assert long_row.posteriors == pytest.approx([0, 1, 0])
    assert min(mixed_row.posteriors[:2]) > 0.2 > mixed_row.posteriors[2]
    assert empty_row.posteriors == pytest.approx(np.exp(classifier.log_priors))


def test_sample_meets_domain_and_source_targets(spark, corpus, classifier):
    docs_df = documents(spark, corpus)
    target_shares = {"code": 0.4, "law": 0.25, "news": 0.35}
    mixture = fit_mixture(
        docs_df,
        classifier,
        MixtureConfig(TargetShares(target_shares), TargetShares(power=0)),
    )
    for group in mixture.groups.collect():
        assert group.expected_tokens == pytest.approx(group.target_tokens, rel=0.006)
    rates = mixture.rates.orderBy("doc_id").toPandas()
    assert rates.domain.tolist() == [domain for *_, domain in corpus]
    assert (
        rates.rate.between(0, 4).all()
        and ((rates.n_copies - rates.rate).abs() < 1).all()
    )

    sample_df = mixture.sample(docs_df)
    assert Counter(sample_df.collect()) == Counter(
        dict(zip(docs_df.collect(), rates.n_copies))
    )
    sampled_shares = rates.n_copies * rates.n_tokens / rates.n_tokens.sum()
    assert sampled_shares.groupby(rates.domain).sum().to_dict() == pytest.approx(
        target_shares, abs=0.04
    )
    assert sampled_shares.groupby(
        rates.source, dropna=False
    ).sum().tolist() == pytest.approx([1 / 3] * 3, abs=0.04)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(sample_df)
        + get_physical_plan(classifier.posteriors(docs_df)),
    )


def test_infeasible_targets_clip_rates_to_bounds(spark, corpus, classifier):
    config = MixtureConfig(
        TargetShares({"law": 0.9, "code": 0.1}), budget_share=0.3, max_rate=1
    )
    rates = (
        fit_mixture(documents(spark, corpus), classifier, config)
        .rates.toPandas()
        .groupby("domain")
        .rate
    )
    assert rates.min()["law"] == rates.max()["law"] == 1
    assert 0 <= rates.min()["news"] <= rates.max()["news"] < 0.15


def test_rates_match_reference_gradient_descent_for_skewed_high_cardinality_sources(
    spark, corpus, classifier
):
    n_docs, n_steps = 18_000, 2
    source_ids = np.where(np.arange(n_docs) % 3, np.arange(n_docs), 0)
    rows = [
        (i, corpus[i % 900][1][:30], f"host {i}" if source_ids[i] else None)
        for i in range(n_docs)
    ]
    docs_df = documents(spark, rows)
    with settings(spark, LARGE_SCALE_CONF):
        mixture = fit_mixture(
            docs_df,
            classifier,
            MixtureConfig(
                TargetShares(power=0), TargetShares(power=0.9), max_steps=n_steps
            ),
        )

    predictions = classifier.posteriors(docs_df).toPandas().sort_values("doc_id")
    posteriors = np.stack(predictions.posteriors)
    tokens = predictions.n_tokens.to_numpy()
    rates = np.ones(n_docs)
    source_tokens = np.bincount(source_ids, tokens)
    target_tokens = tokens.sum() * source_tokens**0.9 / (source_tokens**0.9).sum()
    for _ in range(n_steps):
        domain_errors = ((rates * tokens) @ posteriors - tokens.sum() / 3) / (
            tokens @ posteriors
        )
        source_errors = (
            np.bincount(source_ids, rates * tokens) - target_tokens
        ) / np.maximum(source_tokens, 1)
        rates = np.clip(
            rates - 2 / 3 * (posteriors @ domain_errors + source_errors[source_ids]),
            0,
            4,
        )
    assert mixture.groups.where("kind = 'source'").count() == 12_001
    np.testing.assert_allclose(
        mixture.rates.toPandas().sort_values("doc_id").rate, rates, atol=1e-7
    )


def test_handles_nulls_and_duplicates_without_labels(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b", "x"),
            (1, "a b", "x"),
            (2, None, None),
            (3, "", "x"),
            (None, "c", "x"),
        ],
    )
    mixture = fit_mixture(
        docs_df,
        fit_domain_classifier(docs_df, create_small_df(spark, [], LABEL_SCHEMA)),
    )
    assert sorted(
        mixture.rates.select("doc_id", "n_tokens", "domain", "n_copies").collect()
    ) == [
        (1, 4, None, 1),
        (2, 0, None, 1),
        (3, 0, None, 1),
    ]
    assert Counter(mixture.sample(docs_df).collect()) == Counter(docs_df.collect()[:4])


def test_handles_empty_input(spark, classifier):
    docs_df = documents(spark, [])
    assert fit_mixture(docs_df, classifier).sample(docs_df).collect() == []
