"""Versioned output storage that makes jobs safe to rerun, stop and restart.

Every write goes to a new numbered directory, such as ``estimates/000002-full``, and becomes visible only once its
commit marker exists. Writes are therefore atomic to readers, and nothing is ever overwritten or deleted.
"""

import json
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from rentmark.operators.skew import Lookup
from rentmark.session import allow_unsorted_writes

# Incrementally written tables are compacted once a read has to merge more than this many commits.
COMPACT_AFTER_WRITES = 32

_COMMIT_MARKER = "_COMMITTED"
_FULL_WRITE_TAG = "full"
# A compaction commit tagged fold-7 supersedes all earlier commits from number 7 onward.
_COMPACTION_PREFIX = "fold-"
_KEY_RANGES = 32
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-([\w-]+)")


@dataclass(frozen=True, order=True)
class Commit:
    """A committed write."""

    number: int
    tag: str
    path: str

    @property
    def first_number(self) -> int:
        """The number of the earliest commit that this one supersedes, or its own number if it is incremental."""
        if self.tag.startswith(_COMPACTION_PREFIX):
            return int(self.tag.removeprefix(_COMPACTION_PREFIX))
        return 0 if self.tag == _FULL_WRITE_TAG else self.number


class VersionedFolder:
    """A directory of numbered commits on any Hadoop-compatible file system. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return self._parse(
            [
                marker.getParent().getName()
                for marker in self._glob(f"*/{_COMMIT_MARKER}")
            ]
        )

    def has(self, tag: str | None = None) -> bool:
        """Return whether a commit exists, optionally with the given ``tag``. Only the relevant markers are checked."""
        return any(
            tag in (None, write.tag) and self._is_finished(write)
            for write in reversed(self._started())
        )

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first. Raise FileNotFoundError if there are none."""
        active = []
        for write in reversed(self._started()):
            if (
                not active or write.number < active[0].first_number
            ) and self._is_finished(write):
                active.insert(0, write)
        if not active:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return active

    def commit(
        self,
        write_fn: Callable[[str], None],
        metadata: dict,
        tag: str = _FULL_WRITE_TAG,
    ) -> None:
        """Call ``write_fn`` to populate a new directory, then commit it with a marker containing ``metadata``."""
        writes = self._started()
        name = f"{writes[-1].number + 1 if writes else 1:06d}-{tag}"
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        folder = f"{self.path}/{name}"
        write_fn(folder)
        temp_marker = self._hadoop_path(f"{folder}/{_COMMIT_MARKER}.draft")
        stream = self._files.create(temp_marker, False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        if not self._files.rename(
            temp_marker, self._hadoop_path(f"{folder}/{_COMMIT_MARKER}")
        ):
            raise OSError(f"could not mark {folder} as finished")

    def note(self, commit: Commit) -> dict:
        """Read the metadata stored in a commit's marker."""
        stream = self._files.open(self._hadoop_path(f"{commit.path}/{_COMMIT_MARKER}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def n_bytes(self, commit: Commit) -> int:
        """Return the size of a commit in bytes."""
        return self._files.getContentSummary(self._hadoop_path(commit.path)).getLength()

    def move_in(self, source: str, folder: str) -> None:
        """Rename ``source`` to a new commit's ``folder``. The source may not exist if Spark had no rows to write."""
        self._files.mkdirs(self._hadoop_path(source))
        self._files.mkdirs(self._hadoop_path(self.path))
        if not self._files.rename(self._hadoop_path(source), self._hadoop_path(folder)):
            raise OSError(f"could not move {source} to {folder}")

    def _started(self) -> list[Commit]:
        return self._parse([folder.getName() for folder in self._glob("*")])

    def _is_finished(self, write: Commit) -> bool:
        return self._files.exists(self._hadoop_path(f"{write.path}/{_COMMIT_MARKER}"))

    def _glob(self, pattern: str) -> list:
        statuses = self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        return [status.getPath() for status in statuses or []]

    def _parse(self, names: list[str]) -> list[Commit]:
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, names))
        return sorted(
            Commit(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        )


def _build_commit_metadata(key: Sequence[str], schema: StructType) -> dict:
    return {"key": list(key), "schema": schema.jsonValue()}


def _build_range_filter(keys_df: DataFrame, name: str) -> Column:
    """Build a filter that covers a column's values with a few ranges, for Parquet predicate pushdown."""
    key = F.col(name)
    ranges = keys_df.agg(F.min(key), F.max(key)).collect()
    ((low, high),) = ranges
    if low != high and isinstance(keys_df.schema[name].dataType, IntegralType):
        ranges = (
            keys_df.groupBy(F.floor(key / ((high - low) / _KEY_RANGES)))
            .agg(F.min(key), F.max(key))
            .collect()
        )
    return reduce(
        operator.or_, [key.between(lower, upper) for *_, lower, upper in ranges]
    )


class StoredTable:
    """A Parquet table made up of its latest full write and subsequent deltas. Files are sorted by the key, if any."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._folder.has()

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists."""
        return self._folder.has(tag)

    def tags(self) -> set[str]:
        """Return the tags of all commits."""
        return {commit.tag for commit in self._folder.commits()}

    def replace(
        self, df: DataFrame, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``df``.

        ``key`` lists the columns that later upserts match on. ``partition_by`` is for tables that receive no deltas.
        """
        self._write(
            df.repartitionByRange(*key) if key else df,
            _FULL_WRITE_TAG,
            key,
            partition_by,
        )

    def adopt(self, folder: str, schema: StructType) -> None:
        """Replace the table's contents with the Parquet files just written to ``folder``, without copying them."""
        self._folder.commit(
            lambda target: self._folder.move_in(folder, target),
            _build_commit_metadata((), schema),
        )

    def add(self, df: DataFrame, tag: str, key: Sequence[str] = ()) -> None:
        """Append ``df``, or upsert it by ``key``. Each tag is applied only once, so replays are idempotent."""
        if not self.has(tag):
            self._write(df, tag, key, ())
            self.compact(COMPACT_AFTER_WRITES)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot. ``key_filter`` can drop unneeded keys before any shuffle."""
        return self._combined(self._folder.current(), key_filter)

    def _combined(
        self,
        active: list[Commit],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        metadata = self._folder.note(active[-1])
        schema = StructType.fromJson(metadata["schema"])

        def scan(commits: list[Commit]) -> DataFrame:
            return self._spark.read.schema(schema).parquet(
                *[commit.path for commit in commits]
            )

        if len(active) == 1 or not metadata["key"]:
            return key_filter(scan(active)).select(*schema.names)

        commit_no = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)-[\w-]+/[^/]+$", 1
        ).cast("bigint")
        deltas = key_filter(scan(active[1:]).withColumn("_commit_no", commit_no))
        latest_first = Window.partitionBy(*metadata["key"]).orderBy(
            F.desc("_commit_no")
        )
        latest_deltas = deltas.withColumn(
            "_age", F.row_number().over(latest_first)
        ).filter("_age = 1")
        base = key_filter(scan(active[:1]))
        unchanged = base.join(
            deltas,
            [base[name].eqNullSafe(deltas[name]) for name in metadata["key"]],
            "left_anti",
        )
        return unchanged.select(*schema.names).union(
            latest_deltas.select(*schema.names)
        )

    def read_matching(self, lookup: Lookup) -> DataFrame:
        """Read the current rows whose keys are in ``lookup``, using a range filter to skip irrelevant row groups."""
        range_filter = _build_range_filter(lookup.table, lookup.keys[0])
        return self.read(lambda df: lookup.matching(df.filter(range_filter)))

    def compact(self, max_commits: int = 1) -> None:
        """Compact the latest commits into one if the current snapshot has more than ``max_commits``.

        An older commit is skipped while it is over twice the size of all later commits combined. Each row is therefore
        rewritten a logarithmic number of times, and small deltas never trigger a rewrite of a large table.
        """
        active = self._folder.current()
        if len(active) <= max_commits:
            return
        sizes = [self._folder.n_bytes(commit) for commit in active]
        start = next(
            (i for i in range(len(active) - 2) if sizes[i] <= 2 * sum(sizes[i + 1 :])),
            len(active) - 2,
        )
        df = self._combined(active[start:])
        key = self._folder.note(active[-1])["key"]
        repartitioned = df.repartitionByRange(*key) if key else df.hint("rebalance")
        self._write(
            repartitioned,
            (
                f"{_COMPACTION_PREFIX}{active[start].first_number}"
                if start
                else _FULL_WRITE_TAG
            ),
            key,
            (),
        )

    def _write(
        self, df: DataFrame, tag: str, key: Sequence[str], partition_by: Sequence[str]
    ) -> None:
        df = df.coalesce(1) if df.isLocal() else df
        writer = (df.sortWithinPartitions(*key) if key else df).write.partitionBy(
            *partition_by
        )
        if partition_by:
            allow_unsorted_writes(df.sparkSession)
        self._folder.commit(writer.parquet, _build_commit_metadata(key, df.schema), tag)


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df, partition_by=partition_by)
    return table.read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``."""
    return StoredTable(spark, path).read()
