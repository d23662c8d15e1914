"""Byte-level BPE with ``tiktoken`` and a local rank file. Neither encoding nor decoding requires a shuffle."""

import base64
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tabrisk.errors import InputError
from tabrisk.llm.corpus import (
    to_binary_array,
    map_slices,
    lengths_to_offsets,
    select_texts,
)
from tabrisk.llm.vocabularies import (
    CHUNK_CHARS,
    SPLIT_PATTERN,
    read_vocabulary,
    split_at_safe_boundaries,
)
from tabrisk.runtime import broadcast_object


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line holds a Base64-encoded token and its rank."""
    try:
        lines = filter(None, map(bytes.split, content.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    except ValueError as error:
        raise InputError(f"The rank file is malformed: {error}") from error
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError("The rank file does not have a token for every byte")
    return ranks


class _LazyEncoder:
    """Tokeniser that initialises its encodings lazily, once per worker."""

    def __init__(self, rank_file: bytes, piece_chars: int):
        self.rank_file = rank_file
        self.piece_chars = piece_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = parse_ranks(self.rank_file)
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplitting(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encode_piece(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self.piece_chars:
            return self._splitting.encode_to_numpy(chunk, disallowed_special=())
        # Pre-tokenise here because tiktoken's regex engine overflows its stack on very long runs of whitespace.
        matches = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        return np.fromiter(
            (
                rank
                for match in matches
                for rank in self._unsplitting.encode_ordinary(match)
            ),
            np.uint32,
        )

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encode_piece(chunk)
                for chunk in split_at_safe_boundaries(text, self.piece_chars)
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        return self._splitting.decode_bytes(ids.tolist())


class BytePairCodec:
    """Encode text to token ids using the vocabulary in ``rank_file``, and decode token ids to bytes.

    Special tokens are not supported: their strings are encoded as ordinary text. Long texts are passed to ``tiktoken``
    in chunks of about ``piece_chars`` characters, split only at boundaries that cannot change the token ids.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, piece_chars: int = CHUNK_CHARS
    ):
        content = read_vocabulary(rank_file)
        self.vocabulary_size = len(parse_ranks(content))
        self._coder = broadcast_object(spark, _LazyEncoder(content, piece_chars))

    def encode(
        self, docs: DataFrame, as_bytes: bool = False, round_trip: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row, including duplicates. Empty text has no tokens.

        ``ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set. ``round_trip`` also adds a
        ``decoded`` column in the same pass, avoiding the second Python worker and vocabulary copy per task that
        :meth:`decode` would need.
        """
        encoder_bc = self._coder

        def encode_batch(batch: pa.RecordBatch) -> list:
            ids = [encoder_bc.value.encode(text) for text in batch["text"].to_pylist()]
            offsets = lengths_to_offsets([len(row) for row in ids])
            flat_ids = np.concatenate(ids).astype("<i4")
            ids_col = (
                to_binary_array(flat_ids, 4 * offsets)
                if as_bytes
                else pa.ListArray.from_arrays(offsets, flat_ids)
            )
            columns = [batch["doc_id"], np.diff(offsets), ids_col]
            return (
                [*columns, list(map(encoder_bc.value.decode, ids))]
                if round_trip
                else columns
            )

        schema = f"doc_id bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
        return map_slices(
            select_texts(docs),
            encode_batch,
            f"{schema}, decoded binary" if round_trip else schema,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to raw bytes, which may end mid-character. Return null for a null array or a null or unknown id."""
        encoder_bc = self._coder

        def decode_row(row: pa.ListScalar) -> bytes | None:
            if not row.is_valid or row.values.null_count:
                return None
            try:
                return encoder_bc.value.decode(row.values.to_numpy())
            except (KeyError, OverflowError):
                return None

        @arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return pa.array(map(decode_row, id_lists), pa.binary(), size=len(id_lists))

        return decode_udf(ids)
