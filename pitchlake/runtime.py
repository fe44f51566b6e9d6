"""Spark session utilities: configuration, scratch storage and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Required for correctness: dates are in UTC, invalid casts fail the job, and JSON objects may
# contain duplicate keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These affect only performance and storage, so user-provided values take precedence.
PREFERRED_SETTINGS = {
    # JSON compresses about 15x, so even a small input is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Each row is a whole document, so the default batch of 4,096 rows can reach gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Documents and hex keys take about half as much space as with Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # Each task writes few output partitions; concurrent writers avoid sorting documents first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a cached batch, or its sinks write many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Many plans contain the same stages; this lets them share the generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streams without a watermark accumulate too much state to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Spark estimates the size of parsed JSON from the compressed file, up to 20x too low. Keep the
# static broadcast threshold small and let AQE broadcast larger sides based on runtime statistics.
_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}

# Spark's defaults for these suit a cluster. In local mode, two tasks per core are enough.
_TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to ``spark`` and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)

    def is_unset(key: str) -> bool:
        return spark.conf.get(key, None) is None

    defaults = dict(PREFERRED_SETTINGS)
    if all(map(is_unset, _BROADCAST_SETTINGS)):
        defaults |= _BROADCAST_SETTINGS
    if _is_local(spark):
        num_tasks = str(2 * spark.sparkContext.defaultParallelism)
        defaults |= dict.fromkeys(_TASK_COUNT_SETTINGS, num_tasks)
    for key in filter(is_unset, defaults):
        spark.conf.set(key, defaults[key])
    return spark


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``.

    PySpark has no file system API, and Hadoop's uses the cluster's URI schemes and credentials.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared folder that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a temporary folder, removed when Python exits. A
    cluster has to name one, because its executors share no local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="pitchlake-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def write_scratch(rows: DataFrame) -> str:
    """Write ``rows`` as Parquet to a new scratch path, deleted on exit, and return the path."""
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark, "rows")
    rows.write.parquet(scratch_dir, mode="errorifexists")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table that survives executor loss."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch(rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block.

    Lineage is preserved, so partitions can be recomputed if an executor is lost.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a scratch table that is deleted when the ``with`` block exits.

    Prefer this to caching for documents. The cache stores them uncompressed, so each input split
    becomes a block about 20x its size. Parquet stays compressed, supports column pruning and is
    read in splits of bounded size.
    """
    spark = rows.sparkSession
    scratch_dir = write_scratch(rows)
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that stragglers in one do not block others.

    All actions finish before the first error is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run ``action`` concurrently for all ``names`` and return the results keyed by name."""
    names = list(names)
    results = run_concurrently(
        spark, *(lambda name=name: action(name) for name in names)
    )
    return dict(zip(names, results))


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
