"""Streaming table sinks. Each checkpoint is stored next to its table, so a restarted query resumes where it stopped."""

import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabrisk.operators.ordering import get_top_n_per_group
from tabrisk.runtime import local_frame, require_shared_storage
from tabrisk.sources.storage import (
    VersionFolderManager,
    child,
    exists,
    read_json_document,
    write_json_document,
)

# A keyed table is compacted into a single segment once it has this many segments.
MAX_PIECES = 16

_INDEX_FILE = "_pieces.json"

# RocksDB keeps unbounded state on disk; with changelog checkpointing, each micro-batch uploads only its own changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.RLock()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started inside the block, unless the session configures its own store."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def upsert(
    changes: DataFrame, folders: VersionFolderManager, keys: Sequence[str]
) -> None:
    """Idempotently insert or replace rows by key. ``changes`` must have one row per key.

    Each micro-batch writes only its own rows as a new segment and commits by atomically replacing the index. Segments
    superseded by a compaction are retained for active readers until the next compaction, which deletes those written
    by the current run.
    """
    spark = changes.sparkSession
    table = folders.parent
    index = _read_index(spark, table) or {
        "keys": list(keys),
        "revision": 0,
        "pieces": [],
    }
    revision = index["revision"] + 1
    segments = index["pieces"]
    segment_df = changes.withColumn("_revision", lit(revision))
    if len(segments) >= MAX_PIECES:
        folders.keep_only(spark, segments)
        segment_df = _get_latest_records(
            _read_segments(spark, table, segments).unionByName(segment_df), keys
        )
        segments = []
    segment_df.write.parquet(child(table, new_segment := folders.new()))
    write_json_document(
        spark,
        child(table, _INDEX_FILE),
        {**index, "revision": revision, "pieces": [*segments, new_segment]},
    )


def read_stream_table(
    spark: SparkSession, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current snapshot of an append or upsert sink table. ``schema`` is required if the table is empty."""
    index = _read_index(spark, table)
    if index is None:
        return spark.read.load(table, "parquet", schema)
    return _get_latest_records(
        _read_segments(spark, table, index["pieces"]), index["keys"]
    ).drop("_revision")


def _read_index(spark: SparkSession, table: str) -> dict | None:
    return (
        read_json_document(spark, child(table, _INDEX_FILE))
        if exists(spark, child(table, _INDEX_FILE))
        else None
    )


def _read_segments(spark: SparkSession, table: str, pieces: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[child(table, segment) for segment in pieces])


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_top_n_per_group(rows, keys, [desc("_revision")], 1).drop("place")


@dataclass(frozen=True)
class StreamOutput:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the table, which is empty before the first micro-batch."""
        if not exists(spark, self.table):
            return local_frame(spark, [], self.schema.toDDL())
        return read_stream_table(spark, self.table, self.schema)


def _start_query(
    rows: DataFrame, writer: DataStreamWriter, table: str, trigger_interval: str | None
) -> StreamOutput:
    require_shared_storage(rows.sparkSession, table)
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return StreamOutput(
        triggered_writer.start(checkpointLocation=f"{table.rstrip('/')}.checkpoint"),
        table,
        rows.schema,
    )


def append_stream(
    rows: DataFrame,
    table: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamOutput:
    """Append a stream to a Parquet table exactly once. Without ``trigger_interval``, stop once caught up."""
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(list(partition_by))
        .option("path", table)
    )
    return _start_query(rows, writer, table, trigger_interval)


def upsert_stream(
    aggregated_df: DataFrame,
    table: str,
    keys: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamOutput:
    """Upsert a streaming aggregate into a keyed table. Without ``trigger_interval``, stop once caught up."""
    folders = VersionFolderManager(table)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda changes, _: upsert(changes, folders, keys)
    )
    return _start_query(aggregated_df, writer, table, trigger_interval)


def await_all(outputs: Iterable[StreamOutput]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = [output.query for output in outputs]
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
