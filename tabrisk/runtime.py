"""SparkSession setup and execution helpers shared by all jobs."""

import math
import os
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabrisk.errors import DestinationError, SizeLimitError

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so wide rows run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate upper bound on the rows that one task sorts and caches during model fitting.
LAYOUT_ROWS_PER_PARTITION = 250_000

_VERIFIED_SHARED_DIRS: set[str] = set()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName("tabrisk").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _seen_by_executors(spark: SparkSession, path: str) -> bool:
    num_probes = 2 * spark.sparkContext.defaultParallelism
    return all(
        spark.sparkContext.parallelize([path] * num_probes, num_probes)
        .map(os.path.exists)
        .collect()
    )


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Reject a ``file:`` directory on a cluster unless executors can see a probe file in it (e.g. a shared mount)."""
    if _is_local_mode(spark) or folder in _VERIFIED_SHARED_DIRS:
        return
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    if uri.getScheme() == "file":
        os.makedirs(uri.getPath(), exist_ok=True)
        with tempfile.NamedTemporaryFile(
            prefix=".probe-", dir=uri.getPath()
        ) as probe_file:
            if not _seen_by_executors(spark, probe_file.name):
                raise DestinationError(
                    f"{folder} is local to each machine; name a folder that all executors share"
                )
    _VERIFIED_SHARED_DIRS.add(folder)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in single-process local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise DestinationError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tabrisk-")
    require_shared_storage(spark, shared_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory for the outputs of one run."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that later steps can reuse it even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    checkpointed_df = materialize(df)
    # Spark only cleans up dependencies it has already resolved; toDebugString() forces it to resolve the lineage.
    df.rdd.toDebugString()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_and_count(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count or sum of ``weight``. Task retries can only overcount."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation, F.sum(lit(1) if weight is None else weight).alias("total")
        )
    )
    return checkpointed_df, observation.get["total"] or 0


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``SizeLimitError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"{description} has more than {limit:,} rows")
    return rows


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, with classes included; a plain broadcast only references them."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a library object to all executors. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, using Arrow so that Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_needed(df: DataFrame, core_fraction: float = 1.0) -> DataFrame:
    """Repartition a stored table with few partitions across ``core_fraction`` of the cores for expensive per-row work.

    Streaming DataFrames and tables that already have enough partitions are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = math.ceil(
        core_fraction * df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order; a failure cancels pending ones."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            for future in as_completed(futures):
                future.result()
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Repartition and sort ``df``, which has ``rows`` rows, so that its layout depends only on its unique ``keys``.

    Spark ML seeds its random number generators per partition, so this makes a fit reproducible on a given cluster
    regardless of input layout or task retries. Iterative fits incur task overhead on every iteration, so each
    partition gets at least a few thousand rows.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(math.ceil(rows / 4_000), num_cores),
        math.ceil(rows / LAYOUT_ROWS_PER_PARTITION),
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
