import gzip
from pathlib import Path

from rentmark.plans.ingest import estimate_from_extracts, load_folder
from rentmark.sources import store
from rentmark.sources.extracts import read_lines, parse_and_split_records, write_files
from rentmark.sources.tables import (
    TABLE_SCHEMAS,
    read_pairs,
    read_table,
    create_small_df,
)
from tests.made_up import csv_line
from tests.support import assert_same_rows, get_physical_plan, settings


def test_pairs_round_trip_through_csv(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "analog_pairs")
    csv_lines = [csv_line(raw_df.columns), *[csv_line(row) for row in raw_df.collect()]]
    numbered_lines = [
        (1, line_no, "all", text) for line_no, text in enumerate(csv_lines, 1)
    ]
    lines_df = create_small_df(spark, numbered_lines, TABLE_SCHEMAS["extract_lines"])
    accepted_df, rejected_df = parse_and_split_records(lines_df)
    assert rejected_df.isEmpty()
    # Empty CSV fields are parsed as null, so the empty string is the only value that does not round-trip.
    expected_df = read_pairs(spark, awkward_dir).replace("", None)
    assert_same_rows(
        accepted_df.drop("extract_name", "file_id", "line_no", "price_coeff"),
        expected_df,
    )


def test_line_numbers_are_preserved_across_file_chunks_and_input_splits(
    spark, awkward_dir, out, either_size
):
    lines_df = read_table(spark, awkward_dir, "extract_lines")
    write_files(lines_df, out, lines_per_file=25)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 100,
        },
    ):
        restored_df = read_lines(spark, out).drop("file_path")
    assert_same_rows(
        restored_df.where("line_text != ''"), lines_df.where("line_text != ''")
    )


def test_load_folder_uses_per_file_headers_and_is_idempotent(spark, tmp_path, out):
    input_dir = tmp_path / "new extracts"
    input_dir.mkdir()
    # Synthetic files; lines 4 to 7 of the first are intentionally invalid.
    april_lines = [
        "a_offer_id,b_offer_id,a_target",
        "1,2,50",
        "",
        "1,2",
        "1,2,x",
        ",2,5",
        '1,2,"5',
    ]
    (input_dir / "april.csv").write_bytes("\r\n".join(april_lines).encode())
    (input_dir / "may.csv.gz").write_bytes(
        gzip.compress(b'b_price,"b_offer_id",a_offer_id,a_target\n40,4.0,3,1e2')
    )
    load_folder(spark, str(input_dir), out)
    pairs = load_folder(spark, str(input_dir), out)

    assert len(pairs.columns) == 76
    actual_df = pairs.select(
        "line_no", "a_offer_id", "b_offer_id", "a_price", "price_coeff"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (2, 1, 2, 50, None),
        (2, 3, 4, 100, 2.5),
    ]
    quarantine_df = store.load(spark, f"{out}/quarantine")
    quarantine_df = quarantine_df.select(
        "extract_name", "line_no", "reason", "detail", "line_text"
    )
    assert sorted(map(tuple, quarantine_df.collect())) == [
        ("april", 4, "malformed", "2 fields, but the header has 3", "1,2"),
        ("april", 5, "bad_value", "unreadable a_target", "1,2,x"),
        ("april", 6, "missing_id", None, ",2,5"),
        ("april", 7, "malformed", "unclosed quote", '1,2,"5'),
    ]


def test_estimates_from_extracts_are_stored_with_error_metrics(spark, awkward_dir, out):
    estimates_pdf = estimate_from_extracts(
        read_table(spark, awkward_dir, "extract_lines"), out
    ).toPandas()
    stored_counts = (
        store.load(spark, f"{out}/mape").toPandas().set_index("split").n_scored
    )
    assert (
        stored_counts.to_dict()
        == estimates_pdf.groupby("split").pct_error.count().to_dict()
    )


def test_quotes_in_unquoted_fields_are_literal_and_records_are_written_once(
    spark, tmp_path, out
):
    # Synthetic file; the last line is intentionally malformed.
    lines = [
        "a_offer_id,b_offer_id,a_region",
        '1,2,ЖК "Север"',
        '3,4,5" pipe',
        '5,6,"ЖК ""Юг',
    ]
    (tmp_path / "june.csv").write_text("\n".join(lines), encoding="utf-8")
    pairs = load_folder(spark, str(tmp_path / "june.csv"), out)
    assert dict(pairs.select("a_offer_id", "a_region").collect()) == {
        1: 'ЖК "Север"',
        3: '5" pipe',
    }
    assert store.load(spark, f"{out}/quarantine").select(
        "line_no", "detail"
    ).collect() == [(4, "unclosed quote")]
    assert sorted(path.parts[-3] for path in Path(out).rglob("part-*.parquet")) == [
        "pairs",
        "quarantine",
    ]


def test_parsed_records_support_column_pruning(spark, awkward_dir):
    accepted_df, _ = parse_and_split_records(
        read_table(spark, awkward_dir, "extract_lines")
    )
    assert "ReadSchema: struct<a_price:double>" in get_physical_plan(
        accepted_df.select("a_price")
    )
