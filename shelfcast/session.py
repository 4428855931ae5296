"""Spark session setup for the CLI and tests, and helpers for running actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same plans; the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Order lines expand to 10-30x their on-disk size when sorted or aggregated, so Spark's default
# partition sizes of 64-128 MB would spill.
TARGET_PARTITION_BYTES = 16 * 2**20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Caps the computed shuffle partition count; a higher session setting still takes precedence.
_MAX_PARTITIONS = 2000

_small_partitions_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_conf_restore_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Results do not depend on these settings, so any session can be used."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_sql_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings for plans built and run in this block."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _build_small_partition_conf(
    spark: SparkSession, input_bytes: int
) -> dict[str, str]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    conf = {
        key: min(parse_bytes(spark.conf.get(key)), TARGET_PARTITION_BYTES)
        for key in _PARTITION_SIZE_KEYS
    }
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    conf[_INITIAL_PARTITIONS_KEY] = max(
        num_partitions, min(2 * input_bytes // TARGET_PARTITION_BYTES, _MAX_PARTITIONS)
    )
    return {key: str(value) for key, value in conf.items()}


@contextmanager
def use_small_partitions(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Limit scan and shuffle partitions in this block to about ``TARGET_PARTITION_BYTES``.

    ``input_bytes`` is the size of the input files, used to choose the shuffle partition count. Smaller
    partition sizes already set on the session are kept. Blocks may overlap across threads: the original
    settings are restored when the last one exits.
    """
    with _small_partitions_lock:
        conf_override = override_sql_conf(
            spark, _build_small_partition_conf(spark, input_bytes)
        )
        _conf_restore_stacks.setdefault(spark, ExitStack()).enter_context(conf_override)
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _small_partitions_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _conf_restore_stacks.pop(spark).close()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
