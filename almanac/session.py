"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

# Applied to any session the jobs run in, unless already configured.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Weekly snapshots compress about 30x, so even a small split or partition is expensive to process.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # A single value holds an entire file, and each batch the Parquet reader buffers must stay well under 2 GiB.
    "spark.sql.parquet.columnarReaderBatchSize": "16",
}

# Applied only to sessions created by ``build_session``.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming queries checkpoint in every micro-batch. Let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds an ID for every download or job, which doesn't fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One refresh generates more classes than the default codegen cache holds, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The number of shuffle partitions before adaptive query execution coalesces the small ones.
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Cache of (application ID, folder) pairs verified by ``require_shared_storage``.
_verified_shared_folders: set[tuple[str, str]] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for tables that store entire files as values. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("almanac").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply any ``RUNTIME_DEFAULTS`` that are not already set on the session."""
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without one: there a temporary folder is visible to every task.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="almanac-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    require_shared_storage(spark, folder)
    return folder.rstrip("/")


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if a cluster's executors can't access a ``file:`` folder, since their output would be lost."""
    cache_key = (spark.sparkContext.applicationId, folder)
    if _is_local(spark) or cache_key in _verified_shared_folders:
        return
    probe_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{folder}/probe-{uuid.uuid4().hex}"
    )
    fs = probe_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        try:
            # Write one marker file per core so that every executor reads one.
            for index in range(spark.sparkContext.defaultParallelism):
                marker = fs.create(probe_path.suffix(f"/{index}"))
                marker.writeBytes("shared")
                marker.close()
            spark.read.text(escape_glob_path(probe_path.toString())).collect()
        except (Py4JJavaError, PySparkException) as error:
            raise RuntimeError(
                f"{folder} must be mounted on every executor."
            ) from error
        finally:
            fs.delete(probe_path, True)
    _verified_shared_folders.add(cache_key)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.createNewFile(jvm_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it doesn't exist.

    Intended for folders managed by this library, whose entry names contain no commas or braces.
    """
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    child_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(jvm_path)
    )
    # Serialize the paths to one string to fetch them from the JVM in a single Py4J call.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(child_paths)
    return re.findall(rf"/{re.escape(jvm_path.getName())}/([^/,{{}}]+)[,}}]", listing)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def releasing_shuffles(*sessions: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless a session already configures it.

    Shuffle files otherwise accumulate until the driver runs garbage collection. Intended for jobs that persist every
    step: a DataFrame created inside the block and collected twice recomputes its shuffles.
    """
    unconfigured_sessions = [
        spark
        for spark in sessions
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    ]
    for spark in unconfigured_sessions:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        for spark in unconfigured_sessions:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def default_task_count(spark: SparkSession) -> int:
    """Return a task count that uses every core and is at least the session's shuffle partition count."""
    partition_counts = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(
        INITIAL_PARTITIONS_SETTING, "1"
    )
    return max(spark.sparkContext.defaultParallelism, *map(int, partition_counts))


def task_count_for_load(
    spark: SparkSession, total_load: int, load_per_task: int
) -> int:
    """Return ``default_task_count``, increased as needed to keep the average load within ``load_per_task``."""
    return max(default_task_count(spark), -(-total_load // load_per_task))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores. Use for small, expensive-to-process rows that Spark would pack into few tasks."""
    return df.repartition(default_task_count(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
