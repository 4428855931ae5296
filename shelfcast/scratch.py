"""Intermediate tables in the cluster's shared scratch directory."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import run_concurrently
from shelfcast.sources.folders import resolve_hadoop_path

log = logging.getLogger(__name__)

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/shelfcast-{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the scratch root that is not cleaned up."""
    if output_dir:
        return output_dir
    default_dir = new_scratch_path(spark, "output")
    log.info("Writing to %s", default_dir)
    return default_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this block on exit, so long-running jobs don't accumulate them."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _register_cleanup(spark: SparkSession, path: str) -> None:
    if (created_paths := _scoped_paths.get()) is None:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        created_paths.append(path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory, deleted when its ``scratch_scope`` (if any) or the application exits."""
    path = new_scratch_path(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    _register_cleanup(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back, so it is computed only once.

    The table survives executor loss, downstream steps benefit from column pruning, and Spark
    plans broadcast joins from its actual size.
    """
    path = create_scratch_dir(df.sparkSession)
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage. Unlike ``materialize``, this preserves partitioning and order.

    The checkpoint files have the same lifetime as a directory from ``create_scratch_dir``.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    checkpoint_df = df.checkpoint()
    _register_cleanup(
        df.sparkSession,
        checkpoint_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpoint_df
