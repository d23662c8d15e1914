"""Byte-level prediction by partial matching (Cleary and Witten, 1984), with escape method C and full exclusion.

A byte is encoded in the longest context in which it appeared during training. Each longer observed context first
emits an escape, and the bytes it would have predicted are excluded from the shorter contexts. Below the empty context,
the model falls back to a uniform distribution over the remaining bytes, so every text has a positive probability.

The context trie is stored as a table with one row per node. A node's key is its byte string, prefixed with a 1 and
read as a big-endian integer, so the root is 1 and a node's parent is ``key >> 8``.
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, shiftright

from tabrisk.llm.corpus import lengths_to_offsets
from tabrisk.llm.count_models import CountModel, LookupFn, count_keys
from tabrisk.runtime import materialize_and_count, materialize

# A context and its next byte must fit in a 64-bit key.
MAX_ORDER = 6

# Sentinel bytes that never occur in UTF-8: START pads the initial context and END is encoded at the end of each text.
START, END = b"\xff", b"\xfe"
_ALPHABET_SIZE = 255


def _suffix_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Return the trie key for the last ``length`` bytes of each key."""
    leading_bit = 1 << 8 * length
    return keys & (leading_bit - 1) | leading_bit


def _suffix_key_column(length_expr: str) -> Column:
    return expr(
        f"key & (shiftleft(1L, 8 * ({length_expr})) - 1) | shiftleft(1L, 8 * ({length_expr}))"
    )


@dataclass(frozen=True)
class _PpmScorer:
    order: int
    columns: ClassVar = {"n_symbols": "bigint", "score": "double"}

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = [
            START * self.order + text + END
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        offsets = lengths_to_offsets([len(text) for text in padded])
        windows = np.ndarray(
            offsets[-1], ">i8", b"".join([bytes(7), *padded]), strides=(1,)
        )
        is_encoded = np.ones(len(windows), bool)
        is_encoded[offsets[:-1, None] + np.arange(self.order)] = False
        starts = offsets[:-1] - self.order * np.arange(len(padded))
        return _suffix_keys(windows, self.order + 1)[is_encoded], starts

    def needed(self, keys: np.ndarray) -> np.ndarray:
        node_keys = []
        for length in range(self.order + 1, 0, -1):
            keys = pd.unique(_suffix_keys(keys, length))
            node_keys += [keys, keys >> 8]
        return pd.unique(np.concatenate(node_keys))

    def terms(
        self, keys: np.ndarray, lookup: LookupFn
    ) -> tuple[np.ndarray, np.ndarray]:
        probability, pending = np.ones(len(keys)), np.arange(len(keys))
        excluded_count = excluded_distinct = np.zeros(len(keys), np.int64)
        for length in range(self.order + 1, 0, -1):
            node_keys = _suffix_keys(keys[pending], length)
            count, (_, total, num_distinct, shorter_total) = lookup(node_keys)[
                0
            ], lookup(node_keys >> 8)
            escape_count = num_distinct - excluded_distinct
            step_prob = np.where(count > 0, count, escape_count) / np.maximum(
                total - excluded_count + escape_count, 1
            )
            probability[pending] *= np.where(escape_count > 0, step_prob, 1.0)
            pending, excluded_count, excluded_distinct = (
                arr[count == 0] for arr in (pending, shorter_total, num_distinct)
            )
        probability[pending] /= _ALPHABET_SIZE - excluded_distinct
        return np.ones(len(keys), np.int64), np.log10(probability)


def train_ppm(docs: DataFrame, order: int = 4) -> CountModel:
    """Train a PPM model by building the trie of all contexts of up to ``order`` bytes. Duplicate rows all count.

    Scoring returns ``n_symbols``, the number of bytes plus the end marker, and ``score``, their log10 probability. The
    code length is ``-score * log2(10)`` bits. An empty text consists of the end marker only. With no training rows,
    all symbols are equally likely.

    Each node stores the ``count`` of its byte string and, as a context, the ``total`` and distinct count (``kinds``)
    of the bytes that follow it. ``shorter_total`` is the total count of those same bytes in the next shorter context,
    which reduces exclusion to a subtraction.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    scorer = _PpmScorer(order)
    ngram_counts = materialize(
        count_keys(docs, scorer.keys)
        .withColumn("length", explode(sequence(lit(1), lit(order + 1))))
        .groupBy(_suffix_key_column("length").alias("key"), "length")
        .agg(F.sum("count").alias("count"))
    )
    # At most 256 n-grams share a suffix or a parent, so neither the join key nor the grouping key can be skewed.
    suffix_counts = ngram_counts.select(
        col("key").alias("ending"), col("count").alias("shorter_count")
    )
    context_stats = (
        ngram_counts.withColumn("ending", _suffix_key_column("length - 1"))
        .join(suffix_counts.hint("merge"), "ending", "left")
        .groupBy(shiftright("key", 8).alias("key"))
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("shorter_count").alias("shorter_total"),
        )
    )
    return CountModel(
        *materialize_and_count(
            ngram_counts.drop("length").join(context_stats, "key", "full").fillna(0)
        ),
        scorer,
    )
