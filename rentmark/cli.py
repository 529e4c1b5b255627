"""Command-line interface: ``python -m rentmark <job> --option value ...``.

Each job's options are derived from its function signature, which keeps the two in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentmark.model.boosting import BoostingParams
from rentmark.model.tuning import SEARCH_RANGES, Range
from rentmark.operators.baseline import Baseline
from rentmark.operators.caps import Caps
from rentmark.operators.corrected import AveragingConfig
from rentmark.operators.fill_policy import FillPolicy
from rentmark.plans import corrections, ingest, prepare, pricing, studies, updates
from rentmark.queries import discover_queries
from rentmark.session import build_session
from rentmark.sources import store
from rentmark.sources.extracts import read_lines
from rentmark.sources.tables import TABLE_SCHEMAS, rename_target
from rentmark.streaming import arrivals
from rentmark.streaming.extracts import start_ingest
from rentmark.streaming.runner import FILES_PER_BATCH, arriving_pairs, arriving_text


def _run_query(
    spark: SparkSession, name: str, data: str, out: str | None = None
) -> DataFrame:
    """Run a built-in query and save its result if an output directory is given."""
    result = discover_queries()[name](spark, data)
    return result if out is None else store.save(result, f"{out}/{name}")


JOBS = {
    "query": _run_query,
    "show": store.load,
    "load-extracts": ingest.load_folder,
    "estimate-extracts": ingest.estimate_from_extracts,
    "cap-pairs": prepare.cap_pairs,
    "split-pairs": prepare.split_pairs,
    "split-randomly": prepare.split_pairs_randomly,
    "hold-out": prepare.hold_out,
    "fit-fill": prepare.fit_fill_statistics,
    "prepare-baseline": prepare.prepare_baseline,
    "prepare-corrections": prepare.prepare_corrections,
    "study-prices": studies.study_prices,
    "study-attributes": studies.study_attributes,
    "study-baselines": studies.study_baselines,
    "study-policies": studies.study_fill_policies,
    "choose-baseline": studies.choose_baseline,
    "replay": studies.replay_valuations,
    "try-rule": studies.try_pricing_rule,
    "train": corrections.train_and_estimate,
    "learning-curve": corrections.trace_learning,
    "compare-variants": corrections.compare_model_variants,
    "challenge-baselines": corrections.challenge_baselines,
    "choose-settings": corrections.choose_settings,
    "retrain": corrections.retrain,
    "backtest": corrections.backtest,
    "tune": corrections.tune,
    "shrink-features": corrections.shrink_features,
    "store-history": pricing.store_history,
    "price-baseline": pricing.price_with_baseline,
    "price-setting": pricing.price_with_setting,
    "price-model": pricing.price_with_model,
    "start-flats": updates.start_flats,
    "merge-flats": updates.merge_flats,
    "start-estimates": updates.start_estimates,
    "merge-estimates": updates.merge_estimates,
    "drift-profile": arrivals.store_drift_profile,
    "stream-extracts": start_ingest,
    "stream-analogs": arrivals.start_latest_analogs,
    "stream-daily-prices": arrivals.start_daily_prices,
    "stream-estimates": arrivals.start_nearest_estimates,
    "stream-drift": arrivals.start_drift_monitor,
    "stream-scoring": arrivals.start_scoring,
}


class Option(NamedTuple):
    """A CLI option's help text and the parser that converts its value to a job argument."""

    help: str
    read: Callable[..., object] = lambda spark, text: text


def _make_table_reader(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def read_table(spark: SparkSession, path: str) -> DataFrame:
        table = store.StoredTable(spark, path)
        return rename_target(
            table.read()
            if table.exists()
            else spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        )

    return read_table


def _make_json_parser(
    factory: Callable[[dict], object],
) -> Callable[[SparkSession, str], object]:
    return lambda spark, text: factory(
        json.loads(text if text.startswith("{") else Path(text).read_text("utf-8"))
    )


def _parse_int(spark: SparkSession, text: str) -> int:
    return int(text)


def _parse_count(text: str) -> int | None:
    return None if text == "all" else int(text)


def _make_list_parser(
    parse_item: Callable[[str], object] = str,
) -> Callable[[SparkSession, str], list]:
    return lambda spark, text: [parse_item(item) for item in text.split(",")]


def _parse_averaging(spark: SparkSession, text: str) -> AveragingConfig:
    count, *reducer = text.split(",")
    return AveragingConfig(_parse_count(count), *reducer)


def _build_baseline_grid(given: dict) -> dict[tuple[str, int], Baseline]:
    return {
        (study, int(value)): Baseline(**rule)
        for study, rules in given.items()
        for value, rule in rules.items()
    }


_STREAMS = ("stream", "text")
OPTIONS = {
    "name": Option("a name from 'list'"),
    "data": Option("folder of the input tables"),
    "out": Option("folder for the job's tables"),
    "path": Option("a table that a job stored"),
    "folder": Option("folder of CSV extracts"),
    "lines": Option("folder of CSV extracts", read_lines),
    "pairs": Option(
        "pairs, as Parquet or as a stored table", _make_table_reader("analog_pairs")
    ),
    "deliveries": Option(
        "new pairs with their delivered_at, as Parquet",
        _make_table_reader("pair_arrivals"),
    ),
    "policies": Option(
        "a table of fill policies, as Parquet", _make_table_reader("fill_policies")
    ),
    "configs": Option(
        "a table of baseline settings, as Parquet",
        _make_table_reader("baseline_configs"),
    ),
    "setting_path": Option("the 'setting' folder that choose-baseline stored"),
    "history": Option("output folder of store-history"),
    "model_path": Option("the 'model' folder that a training job stored"),
    "stream": Option("folder in which Parquet deliveries arrive", arriving_pairs),
    "text": Option("folder in which CSV extracts arrive", arriving_text),
    "every": Option(
        "keep running and look for files this often, e.g. '5 minutes'; default: stop when caught up"
    ),
    "analogs_num": Option("analogs per estimate", _parse_int),
    "averaging": Option(
        "analogs per estimate or 'all', and perhaps a reducer, e.g. 12 or all,median",
        _parse_averaging,
    ),
    "analog_counts": Option(
        "numbers of analogs to try, e.g. 8,12,all", _make_list_parser(_parse_count)
    ),
    "reducers": Option("reducers to try, e.g. mean,median", _make_list_parser()),
    "losses": Option("losses to try, of absolute,squared", _make_list_parser()),
    "train_percent": Option("chance of train", _parse_int),
    "val_percent": Option("chance of validation", _parse_int),
    "test_percents": Option(
        "sizes of the holdouts, e.g. 20,50", _make_list_parser(int)
    ),
    "seed": Option("seed of the random draws", _parse_int),
    "n_trials": Option("number of trials", _parse_int),
    "features": Option("comma-separated numeric columns", _make_list_parser()),
    "grid": Option(
        'JSON or a JSON file by rule and value, e.g. {"near": {"3": {"analogs_num": 3}}}',
        _make_json_parser(_build_baseline_grid),
    ),
    "coefficient": Option(
        "SQL, e.g. 'try_divide(a_area_total, b_area_total)'",
        lambda spark, text: F.expr(text),
    ),
    "policy": Option(
        'JSON or a JSON file, e.g. {"price": "keep", "quality": "mean"}',
        _make_json_parser(FillPolicy),
    ),
    "caps": Option(
        'JSON or a JSON file, e.g. {"rooms": 10}',
        _make_json_parser(lambda given: Caps(**given)),
    ),
    "baseline": Option(
        'JSON or a JSON file, e.g. {"max_area_diff": 6}',
        _make_json_parser(lambda given: Baseline(**given)),
    ),
    "params": Option(
        'JSON or a JSON file, e.g. {"loss": "squared"}',
        _make_json_parser(lambda given: BoostingParams(**given)),
    ),
    "ranges": Option(
        'JSON or a JSON file of [low, high, is_log] per parameter, e.g. {"max_depth": [2, 6, false]}',
        _make_json_parser(
            lambda given: SEARCH_RANGES
            | {name: Range(*bounds) for name, bounds in given.items()}
        ),
    ),
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "'")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="rentmark", description="Estimate rents from comparable listings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for job, func in JOBS.items():
        subparser = subparsers.add_parser(
            job, help=_get_doc_summary(func), description=inspect.getdoc(func)
        )
        for name, parameter in inspect.signature(func).parameters.items():
            if name in OPTIONS:
                is_required = parameter.default is inspect.Parameter.empty
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=is_required,
                    help=OPTIONS[name].help,
                )
            if name in _STREAMS:
                subparser.add_argument(
                    "--files-per-batch",
                    type=int,
                    default=FILES_PER_BATCH,
                    help="the most per batch",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    if job == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {_get_doc_summary(query)}")
        return
    if job == "query" and args["name"] not in discover_queries():
        parser.error(f"no query is named {args['name']!r}; 'list' shows them all")

    spark = SparkSession.getActiveSession() or build_session()
    batch_size = args.pop("files_per_batch", None)
    job_kwargs = {
        name: (
            OPTIONS[name].read(spark, text, batch_size)
            if name in _STREAMS
            else OPTIONS[name].read(spark, text)
        )
        for name, text in args.items()
        if text is not None
    }
    if "spark" in inspect.signature(JOBS[job]).parameters:
        job_kwargs["spark"] = spark
    result = JOBS[job](**job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show()
