"""Spark session builders, shared scratch storage and materialization helpers."""

import socket
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation is slow on wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates far more classes than the default cache size of 100, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, which makes whole-stage codegen slower than separate operators.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}
# Unix socket paths have a low length limit, so leave room for Spark's socket file name.
MAX_SOCKET_DIR_LENGTH = 60
# Feature tables are about a sixth smaller than with Snappy.
PARQUET_CODEC = "zstd"


def session_builder(app_name: str = "formbook") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Job results do not depend on them."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def local_builder(
    app_name: str = "formbook", cores: int | str = "*"
) -> SparkSession.Builder:
    """Return a local-mode builder. Python workers use Unix sockets where possible to reduce per-task overhead."""
    builder = session_builder(app_name).master(f"local[{cores}]")
    socket_dir = tempfile.gettempdir()
    if not hasattr(socket, "AF_UNIX") or len(socket_dir) > MAX_SOCKET_DIR_LENGTH:
        return builder
    socket_settings = {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }
    return builder.config(map=socket_settings)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder when nothing is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="formbook-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{get_shared_dir(spark).rstrip('/')}/formbook/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Like `materialize`, but write Parquet for compression and column pruning on later reads."""
    path = new_scratch_path(frame.sparkSession, prefix)
    frame.write.parquet(path, compression=PARQUET_CODEC)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_in_memory(frame: DataFrame) -> DataFrame:
    """Collect `frame` to the driver as an in-memory DataFrame. Its row count must not depend on the data."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def single_row(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a single-row DataFrame from column expressions that reference no table."""
    return spark.sql("VALUES (0)").select(*columns)


def repartition_if_needed(
    frame: DataFrame, *key_columns: str, waves: int = 1
) -> DataFrame:
    """Repartition by key to balance expensive per-row work, unless there are at least `waves` partitions per core."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = frame.rdd.getNumPartitions()
    return (
        frame
        if n_partitions >= waves * cores
        else frame.repartition(max(cores, n_partitions), *key_columns)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
