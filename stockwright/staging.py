"""Materialize intermediate results so that they survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

# Spark reads thousands of rows from a Parquet row group at once, so large rows need small row groups.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.max": 100,
    "compression": "none",
}

# A task that groups or sorts this many rows needs a few hundred MB.
ROWS_PER_TASK = 500_000

_STORED_BYTES_PER_ROW = 16
_DIRECTORY_LISTING_THRESHOLD = 16


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs all tasks in a single process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_staging_dir(spark: SparkSession) -> str:
    """Return this application's own folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or configured_dir.split("://")[-1].rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockwright-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that they can be reused without recomputation."""
    get_staging_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(
    rows: DataFrame, spark: SparkSession | None = None, large_rows: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``spark`` session if given.

    Unlike a checkpoint, which keeps Spark's size estimate, the result has accurate size statistics and supports
    column pruning. Use it in loops, where estimation errors compound, and before joining exploded rows or
    file contents, which Spark would assume are as small as their source and broadcast.
    """
    spark = spark or rows.sparkSession
    path = new_staging_path(spark, "staged")
    rows.write.options(**(_LARGE_ROW_WRITE_OPTIONS if large_rows else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost is not reflected in its input size.

    On a cluster, some executors may not have started yet, so the core count is only a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, get_shuffle_partitions(spark))


def get_task_count(spark: SparkSession, size: int) -> int:
    """Return a task count for ``size`` rows that bounds the rows per task. A size of 0 means unknown."""
    return (
        max(spark.sparkContext.defaultParallelism, size // ROWS_PER_TASK + 1)
        if size
        else parallelism(spark)
    )


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count from the size of the input files, without running a Spark job."""
    files_by_folder = defaultdict(list)
    for uri in rows.inputFiles():
        files_by_folder[uri.rpartition("/")[0]].append(uri)
    jvm = rows.sparkSession._jvm
    hadoop_conf = rows.sparkSession._jsc.hadoopConfiguration()
    as_path = jvm.org.apache.hadoop.fs.Path
    as_uri = jvm.java.net.URI
    total_bytes = 0
    for folder, file_uris in files_by_folder.items():
        for uri in (
            file_uris if len(file_uris) < _DIRECTORY_LISTING_THRESHOLD else [folder]
        ):
            path = as_path(as_uri(uri))
            total_bytes += (
                path.getFileSystem(hadoop_conf).getContentSummary(path).getLength()
            )
    return total_bytes // _STORED_BYTES_PER_ROW


def fits_one_task(rows: DataFrame) -> bool:
    return estimate_row_count(rows) <= ROWS_PER_TASK


def run_in_background(spark: SparkSession, work: Callable[[], T]) -> Future[T]:
    """Run ``work`` in a background thread, so that its Spark jobs run concurrently with the caller's."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(work))
    pool.shutdown(wait=False)
    return future


def run_concurrently(
    spark: SparkSession, work: Callable[[K], T], items: Iterable[K]
) -> dict[K, T]:
    """Apply ``work`` to a small number of items, one thread each, and return the results keyed by item."""
    futures = {item: run_in_background(spark, partial(work, item)) for item in items}
    return {item: future.result() for item, future in futures.items()}
