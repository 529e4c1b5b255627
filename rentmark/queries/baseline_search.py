"""Queries that tune and compare baseline configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmark.operators import baseline, sweeps
from rentmark.operators.baseline import Baseline
from rentmark.operators.reports import mark_best
from rentmark.operators.split import TimeSplit, with_time_split
from rentmark.plans.studies import choose_baseline, replay_valuations, study_baselines
from rentmark.sources.scratch import new_run_dir
from rentmark.sources.tables import read_pairs, read_table

# Maps study name to (reducer, sort columns, analog counts to evaluate).
COUNT_STUDIES = {
    "area": ("mean", baseline.BY_AREA, sweeps.ANALOG_COUNTS),
    "repair": ("mean", baseline.BY_REPAIR_CLASS, sweeps.ANALOG_COUNTS),
    "repair_median": ("median", baseline.BY_REPAIR_CLASS, sweeps.ANALOG_COUNTS),
    "quality_class": ("mean", baseline.BY_QUALITY_CLASS, sweeps.ANALOG_COUNTS),
    "quality": ("mean", baseline.BY_QUALITY, sweeps.QUALITY_ANALOG_COUNTS),
}
CHOSEN_BASELINES = {
    "all_mean": baseline.MEAN_OF_ALL,
    "repair_mean_3": baseline.MEAN_BY_REPAIR_CLASS,
    "quality_class_mean_3": baseline.MEAN_BY_QUALITY_CLASS,
    "quality_class_median_8": baseline.MEDIAN_BY_QUALITY_CLASS,
}


def baseline_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search each analog selection rule on the train split and score its best config on the test split."""
    return study_baselines(read_pairs(spark, data_dir), new_run_dir(spark))


def sweep_analog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train error for each number of nearest analogs, under five sort order and reducer combinations."""
    grid = {
        (study, k): Baseline(reducer, k, sort_by=sort_by)
        for study, (reducer, sort_by, counts) in COUNT_STUDIES.items()
        for k in counts
    }
    pairs = with_time_split(read_pairs(spark, data_dir))
    scores = sweeps.score_baselines(
        pairs, grid, "study string, analogs_num int", ["train"]
    )
    return mark_best(scores, "study", "analogs_num").drop("split")


def sweep_area_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train error and coverage (share of objects with an estimate) for each area tolerance."""
    pairs = read_pairs(spark, data_dir)
    split = TimeSplit(pairs)
    grid = {(limit,): Baseline(max_area_diff=limit) for limit in sweeps.AREA_TOLERANCES}
    scores = sweeps.score_baselines(
        split.label(pairs), grid, "max_area_diff int", ["train"]
    )
    coverage = sweeps.area_coverage(sweeps.nearest_area_gaps(pairs, split))
    metrics = coverage.join(F.broadcast(scores), ["split", "max_area_diff"])
    return mark_best(metrics, "split", "max_area_diff").drop("split", "n_objects")


def coverage_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest area tolerance covering 99 percent of train objects and report its coverage on later splits."""
    pairs = read_pairs(spark, data_dir)
    return sweeps.find_min_tolerance(
        sweeps.area_coverage(sweeps.nearest_area_gaps(pairs, TimeSplit(pairs)))
    )


def worst_matched_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 train objects with the largest area difference from their nearest analog."""
    pairs = read_pairs(spark, data_dir)
    return sweeps.find_worst_matches(
        sweeps.nearest_area_gaps(pairs, TimeSplit(pairs)).filter("split = 'train'"), 15
    )


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the four selected baselines on the train, validation and test splits."""
    grid = {(name,): config for name, config in CHOSEN_BASELINES.items()}
    return sweeps.score_baselines(
        with_time_split(read_pairs(spark, data_dir)), grid, "variant_name string"
    )


def evaluate_baseline_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score every config in the ``baseline_configs`` table in a single job."""
    configs = read_table(spark, data_dir, "baseline_configs")
    return sweeps.score_configs(with_time_split(read_pairs(spark, data_dir)), configs)


def price_with_best_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ``baseline_configs`` entry with the lowest train error and use it to estimate prices for all splits."""
    configs = read_table(spark, data_dir, "baseline_configs")
    return choose_baseline(read_pairs(spark, data_dir), configs, new_run_dir(spark))


def point_in_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each valuation from point-in-time analog prices to show the bias from future and stale pairs."""
    return replay_valuations(read_pairs(spark, data_dir), new_run_dir(spark))
