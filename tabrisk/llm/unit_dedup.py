"""Passage-level deduplication by hashing lines or paragraphs.

Each unit is normalised and hashed, and the earliest occurrence of each digest in the corpus is kept. The only aggregate
is a minimum per digest, which is partially computed map-side before the shuffle, so a unit found in every document
costs no more than a rare one. The first occurrences are then joined back to their documents and all other units are
removed.

Line hashing misses passages pasted into the middle of a line, so sliding windows of words are also treated as units.
If only passages longer than a window need to be detected, winnowing (Schleimer, Wilkerson and Aiken, 2003) samples the
windows by content, so every copy of a passage selects the same ones.

There are as many windows as words, so they are shuffled in *bundles*: consecutive windows that share an *anchor*, the
half-window n-gram with the smallest hash (a minimizer). Among identical bundles, only the earliest can contain first
occurrences. Identical windows have identical anchors, so all its windows are first occurrences unless a different
bundle has the same anchor. Only in that case is the bundle expanded into individual windows.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, collect_list, lit, struct

from tabrisk.llm.corpus import (
    remove_text_spans,
    drop_null_ids,
    map_slices,
    bloom_prefilter,
    sanitize_text,
)
from tabrisk.llm.normalize import normalize_text, hash_words
from tabrisk.operators.joins import lookup_join
from tabrisk.runtime import materialize_and_release_shuffles

_SEPARATORS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[ \t\r]*+\n)+"),
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _TextUnits:
    """The units of one text as ordered word ranges, with the character offsets needed to remove them.

    ``joined`` holds the normalised words, each followed by a space. ``places`` holds their byte offsets in ``joined``,
    followed by its length. A bundle id packs the indices of the bundle's first and last unit into its high and low 32
    bits. A unit that is not in ``windows`` forms a singleton bundle with anchor 0.
    """

    joined: bytes
    places: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    cuts: np.ndarray
    windows: np.ndarray

    def bundles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all bundle ids and their anchors."""
        singletons = np.delete(np.arange(len(self.firsts)), self.windows)
        if not len(self.windows):
            return singletons << 32 | singletons, 0 * singletons
        # Hash only the first eight bytes of each word. Anchor collisions add work but do not affect the result.
        prefixes = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(8), strides=(1,)
        )[self.places[:-1]]
        prefixes <<= 8 * np.maximum(8 - np.diff(self.places), 0).view(np.uint64)
        hash_sums = np.cumsum(
            (prefixes.byteswap() * _HASH_MULTIPLIER).byteswap() * _HASH_MULTIPLIER
        ).view(np.int64)
        hash_sums = np.append(0, hash_sums)
        width = len(self.places) - len(self.windows)
        ngram_hashes = (
            hash_sums[(ngram_size := width - width // 2) :] - hash_sums[:-ngram_size]
        )
        minimizers = sliding_window_view(ngram_hashes, width - ngram_size + 1).argmin(
            axis=1
        ) + np.arange(len(self.windows))
        starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        bundles = (
            self.windows[starts] << 32
            | self.windows[np.append(starts[1:], len(minimizers)) - 1]
        )
        return np.append(singletons << 32 | singletons, bundles), np.append(
            0 * singletons, ngram_hashes[minimizers[starts]] | 1
        )

    def members(self, bundles: Sequence[int]) -> np.ndarray:
        """Return the indices of the units in ``bundles``. A ``~bundle`` entry cancels one occurrence of that bundle."""
        bundle_ids = np.array(bundles, np.int64)
        n_units = len(self.firsts)
        signs = np.where(bundle_ids < 0, -1, 1)
        bundle_ids = np.maximum(bundle_ids, ~bundle_ids)
        bounds = np.minimum([bundle_ids >> 32, (bundle_ids & 0xFFFFFFFF) + 1], n_units)
        ref_counts, stop_counts = (
            np.bincount(bound, signs, n_units + 1) for bound in bounds
        )
        ref_counts[self.windows] = np.cumsum(ref_counts - stop_counts)[self.windows]
        return np.flatnonzero(ref_counts[:n_units] > 0)

    def digests(self, bundles: np.ndarray) -> list[bytes]:
        """Return the digest of the words spanned by each bundle."""
        starts, ends = self.places[
            np.stack([self.firsts[bundles >> 32], self.stops[bundles & 0xFFFFFFFF]])
        ].tolist()
        return [
            xxhash.xxh3_128_digest(self.joined[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def repeated_spans(self, kept: list[int], min_words: int) -> list[tuple[int, int]]:
        """Return the spans of units outside the ``kept`` bundles that reach ``min_words`` or cover the whole text."""
        is_duplicate = np.ones(len(self.firsts), bool)
        n_offsets = len(self.places)
        is_duplicate[self.members(kept)] = False
        if not is_duplicate.any():
            return []
        start_counts, stop_counts = (
            np.bincount(bound[is_duplicate], minlength=n_offsets)
            for bound in (self.firsts, self.stops)
        )
        runs = np.flatnonzero(
            np.diff(np.cumsum(start_counts - stop_counts) > 0, prepend=False)
        ).reshape(-1, 2)
        long_runs = runs[runs[:, 1] - runs[:, 0] >= min(min_words, n_offsets - 1)]
        return list(map(tuple, self.cuts[long_runs].tolist()))


def _winnow(words: list[bytes], window_words: int, passage_words: int) -> np.ndarray:
    """Return the start index of each window that has the minimum hash within at least one passage."""
    if len(words) < passage_words:
        return np.empty(0, np.int64)
    hash_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hash_words(words))])
    candidates = sliding_window_view(
        hash_sums[window_words:] - hash_sums[:-window_words],
        passage_words - window_words + 1,
    )
    starts = candidates.argmin(axis=1) + np.arange(len(candidates))
    return starts[np.concatenate([[True], starts[1:] != starts[:-1]])]


def _split_units(
    text: str, unit: str, window_words: int, passage_words: int | None
) -> _TextUnits:
    normalized = normalize_text(text)
    content = np.frombuffer(f" {normalized} ".replace("\n", " ").encode(), np.uint8)
    joined = content[1:][(content[1:] != 0x20) | (content[:-1] != 0x20)]
    byte_offsets = np.append(0, np.flatnonzero(joined == 0x20) + 1)
    is_word_char = np.frombuffer(f" {normalized}".encode("utf-32-le"), "<u4") > 0x20
    char_offsets = np.append(
        np.flatnonzero(is_word_char[1:] > is_word_char[:-1]), len(text)
    )
    unit_offsets = np.array(
        [
            0,
            *(separator.end() for separator in _SEPARATORS[unit].finditer(text)),
            len(text),
        ]
    )
    word_indices = np.searchsorted(char_offsets, unit_offsets)
    has_words = word_indices[1:] > word_indices[:-1]
    starts = word_indices[:-1][has_words]
    stops = word_indices[1:][has_words]
    # Snap the offset of each unit's first word to the start of the unit.
    char_offsets[starts] = unit_offsets[:-1][has_words]
    if passage_words:
        windows = np.arange(len(byte_offsets) - window_words)
        if passage_words > window_words:
            windows = _winnow(joined.tobytes().split(), window_words, passage_words)
        starts = np.append(starts, windows)
        stops = np.append(stops, windows + window_words)
    # Deduplicate the ranges so that a window spanning exactly one line is not flagged as a duplicate of that line.
    _, order = np.unique(starts * len(byte_offsets) + stops, return_index=True)
    starts, stops = starts[order], stops[order]
    # Winnowed windows are sparse enough that they do not need bundling.
    is_bundled = (stops - starts == window_words) & (passage_words == window_words)
    return _TextUnits(
        joined.tobytes(),
        byte_offsets,
        starts,
        stops,
        char_offsets,
        np.flatnonzero(is_bundled),
    )


def _find_first_occurrences(
    texts: DataFrame, extract_bundles: Callable[[dict], tuple]
) -> DataFrame:
    """Return each bundle's first occurrence. ``extract_bundles`` maps a row to its digests, anchors and bundle ids."""

    def explode_bundles(batch: pa.RecordBatch) -> tuple:
        digests, anchors, bundles = zip(
            *map(extract_bundles, batch.to_pylist()), strict=True
        )
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, bundles)))
        doc_columns = batch["rank"].take(row_indices), batch["doc_id"].take(row_indices)
        return (
            [digest for row in digests for digest in row],
            np.concatenate(anchors),
            *doc_columns,
            np.concatenate(bundles),
        )

    occurrences = map_slices(
        texts,
        explode_bundles,
        "digest binary, anchor bigint, rank double, doc_id bigint, unit bigint",
    )
    earliest = occurrences.groupBy("digest", "anchor").agg(
        F.min(struct("rank", "doc_id", "unit")).alias("first")
    )
    return materialize_and_release_shuffles(
        earliest.select("first.doc_id", "first.unit", "anchor")
    )


def _filter_shared_anchors(bundles: DataFrame) -> DataFrame:
    """Filter the distinct ``bundles`` to those that share an anchor with another bundle."""
    shared_anchors = materialize_and_release_shuffles(
        bundles.filter("anchor != 0")
        .groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor")
    )
    matched = lookup_join(
        bloom_prefilter(bundles, shared_anchors, "anchor"),
        shared_anchors,
        "anchor",
        spread_by="doc_id",
    )
    return materialize_and_release_shuffles(matched.select("doc_id", "unit"))


def remove_duplicate_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 40,
    passage_words: int | None = 40,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate text from ``docs``, adding the ``removed`` spans and their total length ``removed_chars``.

    ``unit`` is "line" or "paragraph". Units are compared ignoring case, punctuation and whitespace. The first
    occurrence is kept, ordered by the numeric ``rank`` (nulls last), then ``doc_id``, then position. Adjacent
    duplicates are merged into one span, which is removed if it has at least ``min_words`` words or covers the whole
    text. This preserves common short phrases; ``min_words=1`` removes every duplicate. A duplicate passage of
    ``passage_words`` words is detected at any offset and removed except for at most ``passage_words - min_words`` words
    at either end (none by default). Set ``passage_words`` to None to compare whole units only.

    Spans are offsets into the original text and extend to the next word or unit. A text with no words is unchanged,
    and a fully duplicated text becomes empty. Rows that share a ``doc_id`` are all returned and are not deduplicated
    against each other.
    """
    if unit not in _SEPARATORS:
        raise ValueError(f"unit must be one of {sorted(_SEPARATORS)}")
    if min_words < 1 or (passage_words is not None and passage_words < min_words):
        raise ValueError("min_words must be positive and at most passage_words")

    def hash_bundles(row: dict) -> tuple:
        units = _split_units(row["text"], unit, min_words, passage_words)
        bundles, anchors = units.bundles()
        return units.digests(bundles), anchors, bundles

    def hash_windows(row: dict) -> tuple:
        units = _split_units(row["text"], unit, min_words, passage_words)
        windows = units.members(row["bundles"])
        return units.digests(bundles := windows << 32 | windows), 0 * windows, bundles

    ranked_docs = drop_null_ids(docs).select(
        coalesce(
            (lit(0) if rank is None else rank).cast("double"), lit(float("nan"))
        ).alias("rank"),
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
    )
    first_bundles = _find_first_occurrences(ranked_docs, hash_bundles)
    collisions = _filter_shared_anchors(first_bundles)
    collisions_by_doc = collisions.groupBy("doc_id").agg(
        collect_list("unit").alias("bundles")
    )
    first_windows = _find_first_occurrences(
        bloom_prefilter(ranked_docs, collisions, "doc_id").join(
            collisions_by_doc.hint("merge"), "doc_id"
        ),
        hash_windows,
    )
    return remove_text_spans(
        docs,
        first_bundles.union(first_windows)
        .drop("anchor")
        .union(collisions.select("doc_id", bitwise_not("unit"))),
        lambda text, kept: _split_units(
            text, unit, min_words, passage_words
        ).repeated_spans(kept, min_words),
    )
