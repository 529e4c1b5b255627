"""SparkSession setup, and the configuration options that the library reads from any session."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import lru_cache, partial

from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.rentmark.broadcastBytes"
ROWS_PER_TASK = "spark.rentmark.rowsPerTask"
CONCURRENT_FITS = "spark.rentmark.concurrentFits"

_DEFAULTS = {
    # Maximum measured size at which a lookup table is broadcast.
    BROADCAST_BYTES: 64 * 1024 * 1024,
    # A key with at most this many rows is never treated as a hot key.
    ROWS_PER_TASK: 100_000,
    # Maximum number of models trained concurrently in searches and comparisons.
    CONCURRENT_FITS: 8,
}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output writers, unless already configured, so partitioned writes need not sort wide rows.

    The setting is never reverted, as that would fail any write that another thread has just planned without a sort.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, "16")


def release_freed_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap, returning freed memory to the operating system.

    A long run of short jobs keeps the JIT compilers and hundreds of threads busy. The C allocator gives them many
    separate arenas and keeps each at its peak size. This is a no-op if the JVM does not support the command.
    """
    with suppress(Py4JJavaError):
        _diagnostic_command(spark.sparkContext._gateway, "systemTrimNativeHeap")()


@lru_cache(maxsize=1)
def _diagnostic_command(gateway: JavaGateway, name: str) -> Callable[[], str]:
    """Wrap a ``jcmd`` command. Calls use the MBeanServer interface, as Py4J cannot access the implementing class."""
    lang = gateway.jvm.java.lang
    arg_types = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    signature = gateway.new_array(lang.Class, len(arg_types))
    args = gateway.new_array(lang.Object, len(arg_types))
    signature[:] = [lang.Class.forName(arg_type) for arg_type in arg_types]
    args[:2] = [
        gateway.jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        ),
        name,
    ]
    method = lang.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", signature
    )
    return partial(
        method.invoke, lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("rentmark").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Jobs build wide plans and repeat stages, so disable call-site capture and enlarge the codegen cache.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Pair rows have 35 to 95 columns, just under Spark's field limit for whole-stage codegen. The JVM
            # JIT-compiles methods of that size late or never; a lower limit generates many small methods instead.
            "spark.sql.codegen.maxFields": "20",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
