"""End-to-end corpus pipeline tests. The insult and email address are synthetic test data."""

import random

import corpus_pipeline
from rentmark.llm.tables import read_corpus
from rentmark.sources.scratch import checkpoint_to_parquet
from tests.llm.corpora import documents, random_text
from tests.support import data_dir


def test_each_stage_applies_its_transformation(spark):
    corpus_dir = data_dir("sf0.001")
    rng = random.Random(1)
    original = random_text(rng, 200)
    injected_rows = [
        (-1, f"{random_text(rng, 30)} you idiot, you moron"),
        (-2, f"{original} and more"),
        *[(-3, original)] * 2,
        (-4, "write to someone@example.org soon"),
        (-5, None),
        (-6, ""),
        (None, "a row without an id"),
    ]
    docs_df = documents(spark, injected_rows).unionByName(
        read_corpus(spark, corpus_dir), allowMissingColumns=True
    )
    columns, results = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, corpus_dir))
        results[name] = docs_df.collect()

    def get_injected_ids(stage_name):
        return sorted(
            row.doc_id or 0
            for row in results[stage_name]
            if row.doc_id is None or row.doc_id < 0
        )

    assert get_injected_ids("toxicity") == [-6, -5, -4, -3, -3, -2, 0]
    assert (
        get_injected_ids("near_duplicates")
        == get_injected_ids("personal_data")
        == [-6, -5, -4, -3]
    )
    (redacted_row,) = [row for row in results["personal_data"] if row.doc_id == -4]
    assert (redacted_row.text, redacted_row.n_chars) == ("write to [EMAIL] soon", 21)
    assert set(results["mixing"]) < set(results["personal_data"])
    assert 0.45 < len(results["mixing"]) / len(results["personal_data"]) < 0.8
    assert {row.doc_id for row in results["packing"]} == {
        row.doc_id for row in results["mixing"]
    }


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for table in ("documents", "labels"):
        read_corpus(spark, data_dir("sf0.001"), table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
