"""Distributed training and scoring for count-based language models that are too large for a single machine.

A model encodes a text as a sequence of 64-bit *keys*, and its count table has one row per key. For scoring, documents
are partitioned into chunks of similar size and the table into shards. Each chunk looks up its distinct keys in the
shards and scores its texts in memory. A frequent key is therefore shuffled once per chunk, not once per occurrence.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64

from tabrisk.llm.corpus import (
    arrow_schema,
    to_binary_array,
    byte_view,
    slice_batches,
    select_texts,
)
from tabrisk.runtime import get_parallelism

CHUNK_BYTES = 16 << 20
SHARD_ROWS = 1_000_000

# Number of keys a task buffers for map-side aggregation before flushing their counts to the shuffle.
_MAX_PENDING_KEYS = 2_000_000

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
LookupFn = Callable[[np.ndarray], np.ndarray]


class Scorer(Protocol):
    """Executor-side scoring logic of a model."""

    columns: dict[str, str]

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated keys of all texts (at least one per text) and the start offset of each text."""

    def needed(self, keys: np.ndarray) -> np.ndarray:
        """Return the distinct table keys that may be looked up when scoring the distinct ``keys``."""

    def terms(self, keys: np.ndarray, lookup: LookupFn) -> Sequence[np.ndarray]:
        """Return each key's contribution to each column. ``lookup`` maps keys to their counts, or zeros if missing."""


@dataclass(frozen=True)
class CountModel:
    """A stored count ``table`` with ``rows`` rows: a unique ``key`` column followed by integer columns."""

    table: DataFrame
    rows: int
    scorer: Scorer


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return every distinct ``key`` in the texts with its ``count``."""

    def merge_counts(count_tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(count_tables)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            totals.select(["key", "count_sum"])
            .rename_columns(["key", "count"])
            .to_batches(1 << 16)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in slice_batches(batches):
            codes, unique_keys = _factorize(extract_keys(batch["text"])[0])
            pending.append(pa.table({"key": unique_keys, "count": np.bincount(codes)}))
            if sum(map(len, pending)) > _MAX_PENDING_KEYS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "key bigint, count bigint")
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pd.factorize(keys, size_hint=min(len(keys), 1 << 17))


def _distinct_keys(scorer: Scorer, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return pd.unique(
        np.concatenate(
            [_factorize(scorer.keys(batch["text"])[0])[1] for batch in batches]
        )
    )


def _build_lookup_requests(
    chunks: DataFrame, scorers: Sequence[Scorer], num_shards: int
) -> DataFrame:
    """Return one row per chunk, model and shard with the ``keys`` to look up. ``asker`` is the requesting chunk's ID."""
    output_ddl = "model int, shard int, asker int, keys binary"
    schema = arrow_schema(output_ddl)

    def build_requests(group_key: tuple, texts: pa.Table) -> pa.Table:
        tables = []
        for model_id, scorer in enumerate(scorers):
            keys = np.sort(
                scorer.needed(_distinct_keys(scorer, slice_batches(texts.to_batches())))
            )
            key_shards = _shard_for_key(keys, num_shards)
            order = np.argsort(key_shards, kind="stable")
            shard_ids, starts = np.unique(key_shards[order], return_index=True)
            packed_keys = to_binary_array(keys[order], 8 * np.append(starts, len(keys)))
            columns = [
                np.full(len(shard_ids), model_id),
                shard_ids,
                np.full(len(shard_ids), group_key[0].as_py()),
                packed_keys,
            ]
            tables.append(pa.table(columns, schema=schema))
        return pa.concat_tables(tables)

    return chunks.groupBy("chunk").applyInArrow(build_requests, output_ddl)


def _shard_for_key(key, num_shards: int):
    """Map an array or column of non-negative keys to shard IDs. The prime modulus makes the ID depend on all key bits."""
    return key % 2_147_483_629 % num_shards


def _build_lookup_responses(
    requests: DataFrame, models: Sequence[CountModel], num_shards: int
) -> DataFrame:
    """Return the matching table rows for each request, packed into one int64 matrix. Missing keys are omitted."""
    output_ddl = "asker int, model int, rows binary"
    schema = arrow_schema(output_ddl)

    def build_responses(shard_requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        if not len(shard_requests) or not len(shard_table):
            return schema.empty_table()
        rows = (
            shard_table["row"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard_table), -1)
        )
        keys, offsets = byte_view(shard_requests["keys"].combine_chunks())
        row_indices = pd.Index(rows[:, 0]).get_indexer(keys.view(np.int64))
        found = np.flatnonzero(row_indices >= 0)
        matrices = to_binary_array(
            rows[row_indices[found]].ravel(),
            rows[0].nbytes * np.searchsorted(found, offsets // 8),
        )
        return pa.table(
            [shard_requests["asker"], shard_requests["model"], matrices], schema=schema
        )

    shard_col = _shard_for_key(col("key"), num_shards).cast("int").alias("shard")
    tables = [
        model.table.select(
            lit(model_id).alias("model"),
            shard_col,
            array(*model.table.columns).alias("row"),
        )
        for model_id, model in enumerate(models)
    ]
    grouped_tables = reduce(DataFrame.union, tables).groupBy("model", "shard")
    return (
        requests.groupBy("model", "shard")
        .cogroup(grouped_tables)
        .applyInArrow(build_responses, output_ddl)
    )


def _make_lookup_fn(responses: pa.Table, model_id: int, num_columns: int) -> LookupFn:
    packed_rows = responses["rows"].filter(
        pa.array(responses["model"].to_numpy() == model_id)
    )
    rows = np.frombuffer(
        b"".join([*packed_rows.to_pylist(), bytes(8 * num_columns)]), np.int64
    ).reshape(-1, num_columns)
    index = pd.Index(rows[:-1, 0].copy())
    return lambda keys: rows[index.get_indexer(keys), 1:].T


def score_texts(
    docs: DataFrame, models: Sequence[CountModel], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the score columns of all ``models`` per row, keeping duplicates. Texts are shuffled once."""
    spark = docs.sparkSession
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_chunks = max(
        math.ceil(total_bytes / chunk_bytes), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(num_chunks, 4 * get_parallelism(spark))
    num_shards = max(
        num_chunks, *(math.ceil(model.rows / SHARD_ROWS) for model in models)
    )
    scorers = [model.scorer for model in models]
    column_counts = [len(model.table.columns) for model in models]
    columns = {"doc_id": "bigint"} | {
        name: dtype for scorer in scorers for name, dtype in scorer.columns.items()
    }
    output_ddl = ", ".join(map(" ".join, columns.items()))
    schema = arrow_schema(output_ddl)

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        lookups = [
            _make_lookup_fn(responses, model_id, num_columns)
            for model_id, num_columns in enumerate(column_counts)
        ]
        batches = []
        for batch in slice_batches(chunk.to_batches()):
            scores = []
            for scorer, lookup in zip(scorers, lookups, strict=True):
                keys, starts = scorer.keys(batch["text"])
                codes, unique_keys = _factorize(keys)
                scores += [
                    np.add.reduceat(term[codes], starts)
                    for term in scorer.terms(unique_keys, lookup)
                ]
            batches.append(pa.record_batch([batch["doc_id"], *scores], schema=schema))
        return pa.Table.from_batches(batches, schema)

    chunk_col = pmod(xxhash64("doc_id"), lit(num_chunks)).cast("int")
    chunks = texts.withColumn("chunk", chunk_col).repartitionById(
        num_partitions, "chunk"
    )
    responses = _build_lookup_responses(
        _build_lookup_requests(chunks, scorers, num_shards), models, num_shards
    ).repartitionById(num_partitions, "asker")
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score_chunk, output_ddl)
    )
