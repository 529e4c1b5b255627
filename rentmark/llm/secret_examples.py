"""Generate secret tagger training data from an unlabeled corpus by injecting synthetic credentials into real text."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.llm.secret_scan import MAX_TRAINING_ROWS, find_pattern_spans
from rentmark.llm.tables import bounded_sample, text_or_empty

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_CONTEXT_WORD_COUNT = 24

# Templates for credentials and hard negatives. {a:n} expands to n random alphanumeric characters, {b:n} to base64,
# {c:n} to uppercase letters and digits, {d:n} to digits, {h:n} to hexadecimal and {w:n} to lowercase letters.
_STANDALONE_SECRET_TEMPLATES = (
    "ghp_{a:36}",
    "glpat-{a:20}",
    "sk-{a:48}",
    "sk_live_{a:24}",
    "xoxb-{d:12}-{d:12}-{a:24}",
    "AIza{a:35}",
    "AKIA{c:16}",
    "ASIA{c:16}",
    "hf_{a:34}",
    "eyJ{a:30}.eyJ{a:60}.{a:43}",
    "{b:40}",
)
_CONTEXTUAL_SECRET_TEMPLATES = (
    "{h:18}",
    "{h:24}",
    "{h:40}",
    "{a:10}",
    "{a:14}",
    "{a:24}",
    "{b:22}==",
    "{w:6}{d:3}",
    "{a:6}#{a:7}",
)
_NON_SECRET_TEMPLATES = (
    "{h:8}-{h:4}-{h:4}-{h:4}-{h:12}",
    "commit {h:7}",
    "commit {h:12}",
    "v{d:1}.{d:2}.{d:1}",
    "{d:4}-{d:2}-{d:2}",
    "{w:6}.{d:2}@{w:4}{d:1}.example.com",
    "https://example.org/{w:5}/{d:4}?{w:3}={w:5}",
    "{d:3}.{d:2}.{d:3}.{d:1}",
    "+1 ({d:3}) 555-{d:4}",
    "{d:16}",
    "#{h:6}",
    "{w:4}{d:2}",
    "get{c:1}{w:5}By{c:1}{w:4}()",
    "{w:5} = {d:3}",
    '{w:6} = "{w:9}"',
    "{w:5}: {w:7}",
    "the password is {w:7}",
    "a secret {w:5}",
    "the key {w:4}",
    "token {w:6}",
    "id={h:8}",
    "DE{d:20}",
    "{c:5}-{c:3}",
)
# (prefix, suffix) pairs that surround a credential.
_ASSIGNMENT_TEMPLATES = (
    ("{name}=", ""),
    ('{name} = "', '"'),
    ("{name}: ", ""),
    ('"{name}": "', '",'),
    ("export {name}='", "'"),
    ("--{name} ", ""),
    ("my {name} is ", ""),
    ("the {name} is ", "."),
    ("Authorization: Bearer ", ""),
    ("postgres://admin:", "@db.example.com/main"),
)
_SECRET_KEY_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "client_secret",
    "token",
    "API_KEY",
    "apikey",
    "key",
)


class _RandomCharFormatter:
    """A format argument that renders random characters, using the format spec as the length."""

    def __init__(self, alphabet: str, rng: random.Random):
        self.alphabet, self.rng = alphabet, rng

    def __format__(self, length: str) -> str:
        return "".join(self.rng.choices(self.alphabet, k=int(length)))


def _generate_value(templates: tuple[str, ...], rng: random.Random) -> str:
    alphabets = {
        "a": _BASE62,
        "b": _BASE62 + "+/",
        "c": string.ascii_uppercase + "234567",
        "d": string.digits,
        "h": _HEX,
        "w": string.ascii_lowercase,
    }
    return rng.choice(templates).format(
        **{
            name: _RandomCharFormatter(alphabet, rng)
            for name, alphabet in alphabets.items()
        }
    )


def plant(text: str, seed: int) -> tuple[str, list[tuple[int, int]]]:
    """Inject a hard negative and usually a credential into an excerpt of ``text``.

    Return the resulting text and the credential's span, if any.
    """
    rng = random.Random(seed)
    words = [] if find_pattern_spans(text) else text.split(" ")
    start = rng.randint(0, max(len(words) - _CONTEXT_WORD_COUNT, 0))
    words = words[
        start : start
        + rng.choice(
            [0, _CONTEXT_WORD_COUNT // 2, _CONTEXT_WORD_COUNT, _CONTEXT_WORD_COUNT]
        )
    ]
    words.insert(
        rng.randint(0, len(words)), _generate_value(_NON_SECRET_TEMPLATES, rng)
    )
    if rng.random() < 0.2:
        return " ".join(words), []
    if rng.random() < 0.3:
        (prefix, suffix), secret = ("", ""), _generate_value(
            _STANDALONE_SECRET_TEMPLATES, rng
        )
    else:
        (prefix, suffix), secret = rng.choice(_ASSIGNMENT_TEMPLATES), _generate_value(
            _STANDALONE_SECRET_TEMPLATES + 2 * _CONTEXTUAL_SECRET_TEMPLATES, rng
        )
    position = rng.randint(0, len(words))
    separator = rng.choice(" \n")
    before = (
        " ".join(words[:position])
        + separator
        + prefix.format(name=rng.choice(_SECRET_KEY_NAMES))
    )
    return before + secret + suffix + separator + " ".join(words[position:]), [
        (len(before), len(before) + len(secret))
    ]


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = MAX_TRAINING_ROWS, seed: int = 0
) -> DataFrame:
    """Generate up to ``n_examples`` labeled texts for ``fit_secret_tagger`` from at most that many sampled documents.

    Context comes from the corpus so that the tagger learns what its non-secret words look like.
    """
    examples_per_doc = max(n_examples // max(docs.count(), 1), 1)
    sampled_docs = bounded_sample(
        docs.select("doc_id", text_or_empty().alias("text")), n_examples
    )
    replicated_docs = sampled_docs.withColumn(
        "use", F.explode(F.sequence(F.lit(1), F.lit(examples_per_doc)))
    )
    seeded_docs = replicated_docs.select(
        F.xxhash64("doc_id", "use", F.lit(seed)).alias("doc_id"), "text"
    )
    inject_udf = F.udf(
        plant,
        "text string, spans array<struct<start: bigint, end: bigint>>",
        useArrow=True,
    )
    return seeded_docs.select(
        "doc_id", inject_udf("text", "doc_id").alias("example")
    ).select("doc_id", "example.*")
