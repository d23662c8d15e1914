"""Helpers for processing documents in Arrow batches and applying the results back to document DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text that a task processes at a time, plus at most one longer document. Bounds the size of temporary arrays.
SLICE_BYTES = 1 << 21
_ROW_OVERHEAD_BYTES = 256

# Bloom filter size in 64-bit words, which is also the maximum row count of its broadcast table.
_BLOOM_FILTER_WORDS = 1 << 19


def sanitize_text(column: str = "text") -> Column:
    """Return the column as a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitised ``text``, dropping rows with a null id."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` bytes of ``text``, preserving row order."""
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        split_points = np.flatnonzero(np.diff(ends // target_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Python rows to a single Arrow record batch."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(*args) for args in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def map_slices(
    texts: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``compute`` to each slice of ``texts`` and return the resulting columns as a DataFrame."""
    output_schema = arrow_schema(schema)
    return texts.mapInArrow(
        lambda batches: (
            pa.record_batch(list(compute(b)), schema=output_schema)
            for b in slice_batches(batches)
        ),
        schema,
    )


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array, and each value's start offset followed by the total length."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets. Inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def count_set_bits(words: np.ndarray) -> np.ndarray:
    """Count set bits at each of the 64 positions in each column of ``words``. The row count must be a multiple of 15.

    Counts are packed into words: a sum of three bits fits a 2-bit lane, and a sum of five of those fits a 4-bit lane.
    """
    lanes, count_dtype = words, np.min_scalar_type(len(words))
    for bits, mask, n_terms in ((1, 0x5555555555555555, 3), (2, 0x3333333333333333, 5)):
        lanes = lanes.reshape(bits, n_terms, -1)
        lanes = np.concatenate(
            [(half & np.uint64(mask)).sum(axis=1) for half in (lanes, lanes >> bits)]
        )
    sums = (
        lanes.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(4, -1, 8 * words.shape[1])
    )
    return np.concatenate(
        [half.sum(axis=1, dtype=count_dtype) for half in (sums & 15, sums >> 4)]
    ).T.reshape(-1, 64)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` may be in ``keys_df``, so that a later join shuffles less data.

    The Bloom filter is a fixed-size bitmap, so the false positive rate grows with the number of keys.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bitmap_df), "_word")
    return joined_df.where(col("_bits").bitwiseAND(bit_mask) != 0).select(df.columns)


def remove_text_spans(
    docs: DataFrame, units_df: DataFrame, find_spans: Callable[[str, list[int]], list]
) -> DataFrame:
    """Remove spans from ``text``, adding the ``removed`` spans and their total length ``removed_chars`` as columns.

    ``units_df`` has a ``doc_id`` and a ``unit`` number per row. ``find_spans`` takes a text and its unit numbers and
    returns sorted, non-overlapping (start, end) code point offsets, zero-based and end-exclusive.
    """
    schema = "text string, removed array<struct<start: bigint, end: bigint>>, removed_chars bigint"
    output_schema = arrow_schema(schema)

    def remove_spans(text: str, units: list[int] | None) -> tuple:
        spans = find_spans(text, units or [])
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        remaining_text = "".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        return remaining_text, spans, len(text) - len(remaining_text)

    @arrow_udf(schema)
    def remove_spans_udf(texts: pa.Array, units: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts, "units": units})])
        row_batches = (
            map(remove_spans, batch["text"].to_pylist(), batch["units"].to_pylist())
            for batch in batches
        )
        return pa.concat_arrays(
            [
                to_record_batch(rows, output_schema).to_struct_array()
                for rows in row_batches
            ]
        )

    existing_cols = {name.lower() for name in docs.columns}
    temp_col = "_" * (1 + max(map(len, existing_cols)))
    units_by_doc = units_df.groupBy("doc_id").agg(collect_list("unit").alias(temp_col))
    joined_df = drop_null_ids(docs).join(units_by_doc.hint("merge"), "doc_id", "left")
    result_df = joined_df.withColumn(
        temp_col, remove_spans_udf.asNondeterministic()(sanitize_text(), temp_col)
    )
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)
