"""DataFrame helpers for nesting rows, materializing intermediate results and summing arrays across tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.types import StructType

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import CHUNK_BYTES
from shelfcast.scratch import materialize, create_scratch_dir, scratch_scope
from shelfcast.session import override_sql_conf

Kernel = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

MAX_BROADCAST_KEYS = 1_000_000
# Settings for the actions that operators trigger: delete shuffle files as soon as a step finishes, and
# cap Arrow batches at the kernels' chunk size. Parquet reader batches are kept small because they
# cannot spill, and a single row may hold a long text or all of its shingles.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_VALUES_PER_SLICE = 2**14
_TASKS_PER_SUM = 256
_SLICE_SCHEMA = "start long, team int, values binary"


def nest_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and add ``temp_columns`` beside it, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *alias_columns(**temp_columns))


def unnest_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by ``nest_row`` and append ``new_columns``, replacing any with the same name."""
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_names),
        *alias_columns(**new_columns),
    )


def materialize_shared(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and delete its upstream shuffle files."""
    with override_sql_conf(df.sparkSession, STEP_SETTINGS):
        return materialize(df)


def cleanup_intermediates(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = df.sparkSession
        path = create_scratch_dir(spark)
        with scratch_scope(spark), override_sql_conf(spark, STEP_SETTINGS):
            result_df = operator(df, *args, **kwargs)
            result_df.write.parquet(path, mode="append")
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a table of fixed-width keys and add a broadcast hint if it is small, to avoid shuffling the other side."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(df: DataFrame, kernel: Kernel, schema: StructType | str) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``, releasing freed memory to the OS at the end of each task.

    Python workers are reused and would otherwise retain the peak memory of earlier tasks.
    """

    def run_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        _release_freed_memory()

    return df.mapInArrow(run_kernel, schema)


def _sum_slices(slices: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(array_slice.as_buffer()) for array_slice in slices["values"]
    )
    return (
        slices.select(["start", "team"])
        .slice(0, 1)
        .append_column("values", pa.array([total.tobytes()]))
    )


def sum_over_tasks(
    df: DataFrame, size: int, accumulate: Callable[[pa.RecordBatch, np.ndarray], None]
) -> np.ndarray:
    """Accumulate each task's batches into a zeroed array of length ``size`` and return the sum across tasks.

    The arrays are sliced and summed in two shuffles, so the driver collects at most one array's worth of data.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            accumulate(batch, total)
        task_group = pa.array(
            [TaskContext.get().partitionId() // _TASKS_PER_SUM], pa.int32()
        )
        for start in range(0, size, _VALUES_PER_SLICE):
            if (array_slice := total[start : start + _VALUES_PER_SLICE]).any():
                yield pa.record_batch(
                    {
                        "start": [start],
                        "team": task_group,
                        "values": [array_slice.tobytes()],
                    }
                )

    sums_df = (
        map_batches(df, compute_partial_sums, _SLICE_SCHEMA)
        .groupBy("start", "team")
        .applyInArrow(_sum_slices, _SLICE_SCHEMA)
    )
    result = np.zeros(size)
    with override_sql_conf(df.sparkSession, STEP_SETTINGS):
        for start, _, values in (
            sums_df.groupBy("start").applyInArrow(_sum_slices, _SLICE_SCHEMA).collect()
        ):
            result[start : start + _VALUES_PER_SLICE] = np.frombuffer(values)
    return result
