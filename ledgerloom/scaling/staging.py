"""Stage intermediate results in the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MIN_SPLIT_BYTES = 4 * 2**20


def get_staging_folder(spark: SparkSession) -> str:
    """Return this session's staging folder under `spark.checkpoint.dir`.

    The setting is optional only in local mode, where executors share one disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the staging folder."""
    return f"{get_staging_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint. Use for results read more than once."""
    get_staging_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_step(rows: DataFrame, step: int) -> DataFrame:
    """Materialize one iteration of a join loop, where `step` counts from 0.

    A checkpoint inherits its plan's size estimate, and every join multiplies that estimate until
    big-integer arithmetic dominates planning time. A periodic Parquet round trip resets it.
    """
    if step % 4 < 3:
        return materialize(rows)
    return materialize_to_parquet(rows, new_staging_path(rows.sparkSession, "step"))


def materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to a new folder as Parquet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def union_staged(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same schema.

    Multiple inputs are written to Parquet one at a time, so that none has to be retained.
    """
    dfs = iter(dfs)
    first_df = next(dfs)
    if (second_df := next(dfs, None)) is None:
        return first_df
    folder = new_staging_path(first_df.sparkSession, "parts")
    for df in chain([first_df, second_df], dfs):
        df.write.parquet(folder, mode="append")
    return first_df.sparkSession.read.schema(first_df.schema).parquet(folder)


def hide_size_estimate(rows: DataFrame) -> DataFrame:
    """Hide the size estimate of `rows` before a high fan-out step, such as reading a list of paths.

    The planner would assume that step's output is as small as its input, and might broadcast it. A
    union with an empty DataFrame that has no statistics makes it wait for runtime sizes instead.
    """
    spark = rows.sparkSession
    return rows.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), rows.schema))


@contextmanager
def scratch_folder(spark: SparkSession, under: str | None = None) -> Iterator[str]:
    """Yield a unique temporary path, in the staging folder by default, and delete it on exit."""
    folder = f"{under or get_staging_folder(spark)}/scratch-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        yield folder
    finally:
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose results are deleted on exit.

    Results are stored as Parquet, which is a fraction of the size of a checkpoint.
    """
    with scratch_folder(spark) as folder:
        yield lambda rows: materialize_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for_small_scan(scan_df: DataFrame, bytes_per_task: int) -> int | None:
    """Return a task count for a scan that would leave cores idle, or None if it wouldn't.

    Spark's minimum split size is 4 MB, and that much compressed input can take seconds to parse.
    """
    size_bytes = int(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // bytes_per_task)
    return num_tasks if num_tasks > 1 + size_bytes // _MIN_SPLIT_BYTES else None


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they are shipped with the tasks that use them.

    Executors then need numpy and pyarrow, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
