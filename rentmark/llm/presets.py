"""Default models and settings shared by the built-in reports and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.llm.domains import MAX_TRAINING_ROWS, fit_domain_classifier
from rentmark.llm.mixing import Mixture, MixtureConfig, TargetShares, fit_mixture
from rentmark.llm.packing import SequenceConfig
from rentmark.llm.tables import bounded_sample
from rentmark.llm.tokenizing import tokenizer_path
from rentmark.llm.toxicity import ToxicityModel
from rentmark.llm.toxicity_training import fit_toxicity

CONTEXT_TOKENS = 2048
# Target 50% English tokens, upweight low-resource languages and small sources, and sample each document at most once.
MIXTURE_CONFIG = MixtureConfig(
    TargetShares({"en": 0.5}, power=0.7),
    TargetShares(power=0.5),
    budget_share=0.6,
    max_rate=1.0,
)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def fit_language_mixture(
    docs: DataFrame, corpus: DataFrame, labels: DataFrame
) -> Mixture:
    """Fit sampling rates for ``docs`` using ``MIXTURE_CONFIG``.

    The language classifier is trained on documents in ``corpus`` that are labelled as high quality.
    """
    high_quality_ids = bounded_sample(
        labels.filter("quality = 1").select("doc_id"), MAX_TRAINING_ROWS
    )
    language_labels = corpus.join(
        F.broadcast(high_quality_ids), "doc_id", "left_semi"
    ).selectExpr("doc_id", "lang AS domain")
    return fit_mixture(
        docs, fit_domain_classifier(corpus, language_labels), MIXTURE_CONFIG
    )


def default_sequence_config() -> SequenceConfig:
    """Return the config for sequences of ``CONTEXT_TOKENS`` tokens with a byte-level BPE tokenizer."""
    return SequenceConfig(tokenizer_path("byte_bpe_50k.json"), CONTEXT_TOKENS)
