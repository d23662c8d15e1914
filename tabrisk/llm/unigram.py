"""Unigram language model with additive smoothing, used as a baseline for stronger language models."""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.corpus import lengths_to_offsets
from tabrisk.llm.count_models import CountModel, LookupFn, count_keys
from tabrisk.llm.normalize import hash_words
from tabrisk.runtime import materialize_and_count

# Words never contain whitespace, so a space is a safe end-of-text marker.
_END_TOKEN = b" "


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = [
        hash_words([*text.lower().split(), _END_TOKEN])
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return (np.concatenate(hashes) >> 1).view(np.int64), lengths_to_offsets(
        [len(h) for h in hashes]
    )[:-1]


@dataclass(frozen=True)
class _UnigramScorer:
    tokens: int
    kinds: int
    smoothing: float
    columns: ClassVar = {
        "n_tokens": "bigint",
        "n_known": "bigint",
        "base_score": "double",
    }

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _token_keys(texts)

    def needed(self, keys: np.ndarray) -> np.ndarray:
        return keys

    def terms(self, keys: np.ndarray, lookup: LookupFn) -> tuple[np.ndarray, ...]:
        (count,) = lookup(keys)
        probability = (count + self.smoothing) / (
            self.tokens + self.smoothing * (self.kinds + 1)
        )
        return np.ones_like(count), np.sign(count), np.log10(probability)


def train_unigram(docs: DataFrame, smoothing: float = 0.1) -> CountModel:
    """Train a unigram model on ASCII-lowercased texts split on ASCII whitespace, with one end token per text.

    Scoring returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability with
    one extra class for all out-of-vocabulary tokens. Tokens are keyed by a 63-bit hash. ``scorer.tokens`` is the total
    number of training tokens.
    """
    counts_df, n_rows = materialize_and_count(count_keys(docs, _token_keys))
    total_tokens, vocab_size = counts_df.agg(F.sum("count"), F.count("*")).first()
    return CountModel(
        counts_df, n_rows, _UnigramScorer(total_tokens or 0, vocab_size, smoothing)
    )
