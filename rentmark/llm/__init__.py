"""Corpus preprocessing for language model training: scanning, filtering, deduplication, mixing and packing.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. The rules below apply to all
operators. Each operator's docstring describes how it handles duplicate rows, null ids and ties.

- Null text is treated as empty. Text is never truncated, regardless of length.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect results, regardless of name. Reports omit them; filters pass them through unchanged.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
