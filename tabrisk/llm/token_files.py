"""Storage format for a tokenised corpus: a single stream of token ids in ``doc_id`` order, packed with Simple-8b.

The stream is partitioned into *parts*, one per file, and each part into *segments* of whole documents. Each segment is
stored as one record:

==================  ============================================================================
``part``            partition index of the segment's file
``start``           token offset of the segment within that file
``doc_ids``         sorted document ids; ``first_doc_id`` and ``last_doc_id`` allow data skipping
``doc_offsets``     token offset of each document, followed by the total token count
``block_offsets``   word offset of each block of 1,024 tokens, followed by the total word count
``words``           little-endian 64-bit Simple-8b words
==================  ============================================================================

Records are written as uncompressed Parquet under ``segments``, so Spark's commit protocol works on any file system and
task retries leave no partial output. The ``parts`` table stores the global token offset of each file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, element_at, lit

from tabrisk.errors import SizeLimitError
from tabrisk.llm import simple8b
from tabrisk.llm.corpus import (
    arrow_schema,
    to_record_batch,
    to_binary_array,
    slice_batches,
    select_texts,
)
from tabrisk.llm.word_cache import CachingTokenizer
from tabrisk.runtime import broadcast_object, get_parallelism
from tabrisk.sources.storage import child, resolve_current_version, publishing

# Capped because readers broadcast one row per part.
MAX_PARTS = 1_000_000

_SEGMENT_SCHEMA = (
    "part int, start bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_offsets array<bigint>, block_offsets array<bigint>, words binary"
)
_PART_SCHEMA = "part int, ids_before bigint"

# Segments are large, so the Parquet writer must check the row group size after every record.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    destination: str,
    end_id: int = 0,
    parts: int | None = None,
) -> None:
    """Tokenise each text, append ``end_id`` and overwrite the token files at ``destination``.

    An empty text is stored as just ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by text.
    ``parts`` is the number of output files and defaults to the session's parallelism.
    """
    spark = docs.sparkSession
    parts = parts or get_parallelism(spark)
    if parts > MAX_PARTS:
        raise SizeLimitError(f"Token files can have at most {MAX_PARTS:,} parts")
    tokenizer = broadcast_object(spark, CachingTokenizer(tokenizer_file))
    schema = arrow_schema(_SEGMENT_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in slice_batches(batches):
            doc_ids = batch["doc_id"].to_numpy()
            token_ids, offsets = tokenizer.value.encode(batch["text"])
            words, block_offsets = simple8b.encode(
                np.insert(token_ids, offsets[1:], end_id)
            )
            offsets = offsets + np.arange(len(offsets))
            payload = words.astype("<u8").tobytes()
            yield to_record_batch(
                [
                    (
                        part,
                        start,
                        doc_ids[0],
                        doc_ids[-1],
                        doc_ids,
                        offsets,
                        block_offsets,
                        payload,
                    )
                ],
                schema,
            )
            start += int(offsets[-1])

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with publishing(spark, destination) as version_dir:
        sorted_docs.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(child(version_dir, "segments"))
        segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(
            child(version_dir, "segments")
        )
        part_sizes = segments.groupBy("part").agg(
            F.sum(element_at("doc_offsets", -1)).alias("ids")
        )
        running_total = F.sum("ids").over(Window.partitionBy(lit(0)).orderBy("part"))
        part_sizes.select(
            "part", (running_total - col("ids")).alias("ids_before")
        ).write.parquet(child(version_dir, "parts"))


def read_token_files(
    spark: SparkSession,
    location: str,
    doc_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the global token offset ``start``, ``n_tokens`` and token ``ids`` for each stored document.

    ``ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set. ``doc_range`` is an inclusive
    range of document ids; only the matching segments are read and only the matching blocks are decoded.
    """
    version_dir = resolve_current_version(spark, location, "The token files")
    min_doc_id, max_doc_id = doc_range or (
        np.iinfo(np.int64).min,
        np.iinfo(np.int64).max,
    )
    output_ddl = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
    schema = arrow_schema(output_ddl)

    def decode_segment(segment: pa.StructScalar) -> pa.RecordBatch:
        doc_ids, offsets, block_offsets = (
            segment[name].values.to_numpy()
            for name in ("doc_ids", "doc_offsets", "block_offsets")
        )
        first = np.searchsorted(doc_ids, min_doc_id)
        stop = np.searchsorted(doc_ids, max_doc_id, "right")
        offsets = offsets[first : max(first, stop) + 1]
        words = np.frombuffer(segment["words"].as_buffer(), "<u8")
        values = simple8b.decode_range(words, block_offsets, offsets[0], offsets[-1])
        value_offsets = offsets - offsets[0]
        if as_bytes:
            token_ids = to_binary_array(values.astype("<u4"), 4 * value_offsets)
        else:
            token_ids = pa.ListArray.from_arrays(value_offsets, values.view(np.int64))
        starts = segment["start"].as_py() + offsets[:-1]
        return pa.record_batch(
            [doc_ids[first:stop], starts, np.diff(offsets), token_ids], schema=schema
        )

    segments = (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(child(version_dir, "segments"))
        .filter(
            (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
        )
        .join(
            broadcast(
                spark.read.schema(_PART_SCHEMA).parquet(child(version_dir, "parts"))
            ),
            "part",
        )
        .withColumn("start", col("start") + col("ids_before"))
    )
    return segments.mapInArrow(
        lambda batches: (
            decode_segment(segment)
            for batch in batches
            for segment in batch.to_struct_array()
        ),
        output_ddl,
    )
