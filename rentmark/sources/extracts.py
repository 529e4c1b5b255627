"""Read CSV extracts of pairs as numbered lines, and parse the lines into typed or rejected records.

Spark's CSV reader applies one column order to all files, and reports neither a record's line number nor why it failed.
Files are therefore read as text, which is still splittable, and each line is parsed in the JVM using its file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmark.functions.pricing import price_ratio
from rentmark.operators.skew import Lookup
from rentmark.schema import RAW_OBJECT_PRICE, RAW_PAIR_TYPES
from rentmark.sources.scratch import new_run_dir, checkpoint_to_parquet
from rentmark.sources.tables import rename_target

# Rejection reasons, in order of precedence.
REJECTION_REASONS = ("malformed", "bad_value", "missing_id")
NULL_MARKERS = ("", "NaN", "nan", "NULL")
LINES_PER_FILE = 100_000
# Partition directories written by parse_and_split_records.
ACCEPTED = "is_accepted=true"
REJECTED = "is_accepted=false"

# The partition layout produced by write_files, and Spark's placeholder for an empty partition value.
_PARTITION_PATH_PATTERN = r"/extract_name=([^/]*)/file_id=(-?\d+)/skipped=(\d+)/[^/]*$"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Matches one quoted or unquoted field and its trailing comma. Each match must start where the previous one ended.
# A quote is special only at the start of a field.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
# Type -> (validation regex, SQL conversion). A cast alone would also accept padding, 'Infinity', '1d' and partial
# dates. The conversion returns null if a cell matches the regex but is still invalid, such as 2023-02-30.
_TYPE_PARSERS = {
    "bigint": (r"[+-]?\d+(\.0)?", "try_cast(substring_index(cell, '.', 1) AS bigint)"),
    "int": (r"[+-]?\d+(\.0)?", "try_cast(substring_index(cell, '.', 1) AS int)"),
    "double": (r"[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?", "try_cast(cell AS double)"),
    "boolean": ("True|False", "cell = 'True'"),
    "timestamp_ntz": (
        r"(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?",
        "try_cast(cell AS timestamp_ntz)",
    ),
}
_COLUMNS_BY_TYPE = {
    kind: [name for name, dtype in RAW_PAIR_TYPES.items() if dtype == kind]
    for kind in (*_TYPE_PARSERS, "string")
}


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as lines with file metadata, as input for :func:`number_lines`."""
    return with_file_metadata(
        spark.read.option("recursiveFileLookup", "true").text(folder)
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's file path and block start offset to a batch or streaming text source."""
    return text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number lines that are still in read order, returning ``file_id, line_no, extract_name, line_text, file_path``.

    Each file block is numbered independently and then offset by the preceding blocks' line counts, so no file has to
    pass through a single task. Partition paths from :func:`write_files` supply the extract name and file ID. Any other
    file is treated as a separate extract, with a hash of its path as the ID.
    """
    lines = checkpoint_to_parquet(
        text_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    blocks = lines.groupBy("file_path", "block").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("n")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("n")
    path = _unescape(F.col("file_path"))
    extract, file_id, skipped = (
        F.regexp_extract(path, _PARTITION_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    file_name = F.regexp_extract(path, r"([^/.]*)[^/]*$", 1)
    extract_name = (
        F.when(file_id == "", file_name)
        .when(extract == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(_unescape(extract))
    )
    block_metadata = blocks.select(
        "file_path",
        "block",
        (n_preceding - F.col("first_id") + 1).alias("shift"),
        F.coalesce(skipped.try_cast("bigint"), F.lit(0)).alias("skipped"),
        F.coalesce(file_id.try_cast("bigint"), F.xxhash64("file_path")).alias(
            "file_id"
        ),
        extract_name.alias("extract_name"),
    ).withColumn(
        "part_no",
        F.rank().over(Window.partitionBy("file_id").orderBy("skipped", "file_path")),
    )
    return (
        Lookup(block_metadata, "file_path", "block")
        .attach(lines)
        .withColumn(
            "line_no", F.expr("if(row_id + shift = 1, 1, row_id + shift + skipped)")
        )
        .filter("line_no != 1 OR part_no = 1")
        .select("file_id", "line_no", "extract_name", "line_text", "file_path")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files under ``folder`` as numbered lines."""
    return number_lines(read_text(spark, folder))


def _unescape(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def write_files(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write extract lines to a new directory as CSV files that round-trip through :func:`read_lines`.

    Long files are split into parts, each of which repeats the header and records its line offset in ``skipped``.
    Missing lines are written as blank lines to preserve line numbers.
    """
    partition_cols = ["extract_name", "file_id", "skipped"]
    chunked = lines.withColumn(
        "skipped",
        F.expr(f"greatest(line_no - 2, 0) div {lines_per_file} * {lines_per_file}"),
    )
    records = chunked.filter("line_no > 1").selectExpr(
        *partition_cols, "line_no - skipped AS position", "line_text"
    )
    headers = (
        chunked.select(*partition_cols)
        .distinct()
        .join(
            lines.filter("line_no = 1").select("file_id", "line_text"),
            "file_id",
            "left",
        )
        .selectExpr(
            *partition_cols, "1L AS position", "coalesce(line_text, '') AS line_text"
        )
    )
    n_missing = (
        F.col("position")
        - F.lag("position", 1, 0).over(
            Window.partitionBy(*partition_cols).orderBy("position")
        )
        - 1
    )
    padded = F.concat(F.repeat(F.lit("\n"), n_missing.cast("int")), "line_text")
    sorted_df = (
        headers.union(records)
        .withColumn("line_text", padded)
        .sortWithinPartitions(*partition_cols, "position")
    )
    sorted_df.drop("position").write.partitionBy(*partition_cols).text(folder)


def _split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the unquoted fields of ``line_text``, or null if its quoting is malformed."""
    matched = lines.withColumn(
        "raw",
        F.regexp_extract_all(
            F.concat("line_text", F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
        ),
    )
    unquote_sql = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    fields = F.expr(
        f"if(concat_ws(',', raw) = line_text, transform(raw, field -> {unquote_sql}), NULL)"
    )
    return matched.withColumn("fields", fields).drop("raw")


def _parse_headers(lines: DataFrame) -> DataFrame:
    return _split_fields(lines.filter("line_no = 1")).selectExpr(
        "file_id", "fields AS header"
    )


def _column_names_sql(kind: str) -> str:
    return f"array({', '.join(map(repr, _COLUMNS_BY_TYPE[kind]))})"


def _parsed_values_sql(kind: str) -> str:
    """Build SQL that parses the cells of one type, yielding null for null or unparseable cells."""
    if kind == "string":
        return "string_cells"
    pattern, cast_sql = _TYPE_PARSERS[kind]
    return f"transform({kind}_cells, cell -> if(cell RLIKE r'\\A(?:{pattern})\\z', {cast_sql}, NULL))"


def _first_invalid_column_sql(kind: str) -> str:
    """Build SQL that names the first column of a type with an unparseable or non-finite value, or null if none."""
    is_valid = "abs(value) < double('inf')" if kind == "double" else "value IS NOT NULL"
    failures = f"zip_with({kind}_cells, {kind}_values, (cell, value) -> cell IS NOT NULL AND ({is_valid}) IS NOT TRUE)"
    return f"get({_column_names_sql(kind)}, int(array_position({failures}, true)) - 1)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each record into source metadata, the 73 typed pair columns, and a ``reason`` and ``detail`` if rejected.

    Only rejected records keep their ``line_text``. Materialize the result before filtering, or Spark inlines all the
    parsing logic into the predicate. Cells are processed as one array per type to keep the generated code small.
    """
    layouts = _parse_headers(lines).selectExpr(
        "file_id",
        "array_size(header) AS width",
        *[
            f"transform({_column_names_sql(kind)}, name -> int(array_position(header, name)) - 1) AS {kind}_positions"
            for kind in _COLUMNS_BY_TYPE
        ],
    )
    records = Lookup(layouts, "file_id").attach(
        lines.filter("line_no != 1 AND line_text != ''")
    )
    cell_sql = f"if(get(fields, at) IN {NULL_MARKERS}, NULL, get(fields, at))"
    column_exprs = [
        f"{kind}_values[{index}] AS {name}"
        for kind, names in _COLUMNS_BY_TYPE.items()
        for index, name in enumerate(names)
    ]
    typed_df = (
        _split_fields(records)
        .selectExpr(
            *lines.columns,
            *[
                f"transform({kind}_positions, at -> {cell_sql}) AS {kind}_cells"
                for kind in _COLUMNS_BY_TYPE
            ],
            "CASE WHEN width IS NULL THEN 'no readable header' WHEN fields IS NULL THEN 'unclosed quote' "
            "WHEN size(fields) != width THEN concat(size(fields), ' fields, but the header has ', width) END AS defect",
        )
        .selectExpr(
            "*",
            *[
                f"{_parsed_values_sql(kind)} AS {kind}_values"
                for kind in _COLUMNS_BY_TYPE
            ],
        )
        .selectExpr(
            *lines.columns,
            *column_exprs,
            "defect",
            f"coalesce({', '.join(map(_first_invalid_column_sql, _TYPE_PARSERS))}) AS bad_column",
        )
    )
    reason = (
        F.when(F.isnotnull("defect"), "malformed")
        .when(F.isnotnull("bad_column"), "bad_value")
        .when(F.expr("a_offer_id IS NULL OR b_offer_id IS NULL"), "missing_id")
    )
    return typed_df.withColumn("reason", reason).selectExpr(
        *[name for name in lines.columns if name != "line_text"],
        *RAW_PAIR_TYPES,
        "reason",
        "coalesce(defect, concat('unreadable ', bad_column)) AS detail",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )


def parse_and_split_records(
    lines: DataFrame, folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse lines, write them once as Parquet to a new ``folder``, and return the accepted and rejected records.

    Accepted records have ``extract_name, file_id, line_no``, the pair columns and ``price_coeff``.
    """
    folder = folder or new_run_dir(lines.sparkSession)
    derived_cols = {"price_coeff": price_ratio(), "is_accepted": F.isnull("reason")}
    parsed_df = rename_target(parse_lines(lines)).withColumns(derived_cols)
    parsed_df.write.partitionBy("is_accepted").parquet(folder)
    records = lines.sparkSession.read.schema(parsed_df.schema).parquet(folder)
    value_cols = [
        *["a_price" if name == RAW_OBJECT_PRICE else name for name in RAW_PAIR_TYPES],
        "price_coeff",
    ]
    accepted_df = records.filter("is_accepted").selectExpr(
        "extract_name", "file_id", "line_no", *value_cols
    )
    return accepted_df, records.filter("NOT is_accepted").drop(
        *value_cols, "is_accepted"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's loaded record count, rejections by reason, and missing or unknown header columns."""
    count_cols = [
        "n_records",
        *[f"n_{reason}" for reason in REJECTION_REASONS],
        "n_loaded",
    ]
    conditions = [
        "true",
        *[f"reason = '{reason}'" for reason in REJECTION_REASONS],
        "reason IS NULL",
    ]
    counts = parse_lines(lines).groupBy("file_id")
    counts = counts.agg(
        *[
            F.expr(f"count_if({cond}) AS {name}")
            for name, cond in zip(count_cols, conditions)
        ]
    )
    files = lines.select("file_id").distinct().join(counts, "file_id", "left")
    files = files.join(_parse_headers(lines), "file_id", "left")
    expected_cols = F.lit(list(RAW_PAIR_TYPES))
    header = F.expr("coalesce(header, array())")
    return files.fillna(0, count_cols).select(
        "file_id",
        *count_cols,
        F.sort_array(F.array_except(expected_cols, header)).alias("absent_columns"),
        F.sort_array(F.array_except(header, expected_cols)).alias("unknown_columns"),
    )
