"""Helpers for running multi-step jobs: scratch space, caching and concurrent actions."""

import math
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Optional codegen settings for wide rows: keep generated methods small enough to be JIT-compiled,
# and cache generated classes long enough for later steps of a job to reuse them.
RECOMMENDED_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not (configured_dir or sc.master.startswith("local")):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="loadcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, which all executors share."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back, truncating the lineage."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``rows`` as a scratch table that survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Scans that already have more partitions than cores are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def compute_num_partitions(rows: DataFrame, rows_per_partition: float) -> int:
    """Return a partition count that averages at most ``rows_per_partition`` rows per partition.

    The count is rounded up to a multiple of the number of cores.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows.count() / rows_per_partition / cores))


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, at_once: int
) -> list:
    """Map ``action`` over ``items`` in a thread pool so that their Spark jobs run concurrently."""
    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[Future]:
    """Run ``action`` in a background thread while the ``with`` block executes.

    Waits for the action on exit, and raises if either the action or the block fails.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()


class TaskTimer:
    """Accumulates the time that Spark tasks spend in wrapped functions."""

    def __init__(self, spark: SparkSession):
        self._spent = spark.sparkContext.accumulator(0.0)

    def timed(self, func: Callable) -> Callable:
        """Wrap a single-argument function so that its elapsed time is added to this timer."""
        accumulator = self._spent

        def wrapper(arg):
            start_time = time.perf_counter()
            result = func(arg)
            accumulator.add(time.perf_counter() - start_time)
            return result

        return wrapper

    @property
    def seconds(self) -> float:
        """Total seconds recorded by completed tasks."""
        return self._spent.value


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted statistics.

    The result is a local relation, so the optimizer knows its size.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
