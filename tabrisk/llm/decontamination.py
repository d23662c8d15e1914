"""Benchmark decontamination: detect documents that contain benchmark items.

Items are indexed with BM25, and every passage of every document is run as a query. Passages overlap by 50%, and long
items are split into index entries of at most half a passage, so each entry fits entirely within some passage. All
entries above the score threshold are retrieved, and the item's question and answer are then verified word by word
against the text around the passage. Entries overlap so that every n-gram of ``telling_words`` words falls entirely
within one of them, and an entry's effective threshold never exceeds the score of its lowest-weighted such n-gram.

Terms are short word n-grams, because unigrams are not selective enough to prune passages of about a hundred words. The
index is broadcast, so documents are never shuffled. A benchmark too large for one broadcast is searched shard by shard.
"""

import math
from dataclasses import astuple, dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    col,
    collect_set,
    explode,
    flatten,
    left,
    length,
    lit,
    pmod,
    size,
    sort_array,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tabrisk.llm.bm25 import InvertedIndex, term_weights
from tabrisk.llm.corpus import (
    drop_null_ids,
    map_slices,
    lengths_to_offsets,
    select_texts,
    sanitize_text,
)
from tabrisk.llm.normalize import normalized_words, hash_ngrams, hash_words
from tabrisk.runtime import broadcast_object, materialize

SHARD_WORDS = 1_000_000

# Adjacent passages share a verification window, sized so that a text as long as the item needs about this many checks.
_CHECKS_PER_ITEM = 4

_MATCH_TYPE = "struct<item_id: bigint, score: double, overlap: double, question_overlap: double, answer_overlap: double>"
_MATCH_ARRAY_TYPE = f"array<{_MATCH_TYPE}>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for candidate retrieval and contamination checks.

    A passage has ``2 * stride`` terms, each an n-gram of ``term_words`` words. It retrieves an entry if it reaches the
    fraction ``min_score`` of the entry's BM25 self-score, or the score of any ``telling_words`` consecutive words in it.
    A word of an item is *matched* if it is part of an n-gram of ``match_words`` words (or an entire shorter question or
    answer) that also occurs in the document. The document is contaminated if at least the fraction ``min_overlap`` of
    the item's words is matched, or if it contains ``telling_words`` consecutive words of the item, which may span the
    question and the answer. Items longer than ``item_words`` words are split into equal parts that are evaluated and
    reported separately, so that no item exceeds the shard size.
    """

    term_words: int = 3
    stride: int = 64
    min_score: float = 0.15
    match_words: int = 4
    min_overlap: float = 0.5
    telling_words: int = 13
    item_words: int = 100_000

    def __post_init__(self):
        if min(astuple(self)) <= 0:
            raise ValueError("All settings of a leak rule must be positive")
        if self.telling_words < self.term_words:
            raise ValueError("telling_words must be at least term_words")

    @property
    def telling_terms(self) -> int:
        """Number of consecutive matching terms that guarantees an item is retrieved."""
        return min(self.telling_words - self.term_words + 1, self.stride)

    def parts(self, question: np.ndarray, answer: np.ndarray) -> list[list[np.ndarray]]:
        """Split an item into (question, answer) parts, overlapping so that no ``telling_words``-gram is lost."""
        words = np.concatenate([question, answer])
        boundaries = np.linspace(
            0, len(words), math.ceil(len(words) / self.item_words) + 1, dtype=np.int64
        )
        return [
            np.split(
                words[start : stop + self.telling_words - 1],
                [max(len(question) - start, 0)],
            )
            for start, stop in pairwise(boundaries)
        ]

    def entries(self, question: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
        """Return the terms of each index entry of an item. Every ``telling_words``-gram falls within some entry."""
        words = np.concatenate([question, answer])
        entry_terms = []
        overlap = self.telling_terms - 1
        index_separately = min(len(question), len(answer)) >= self.telling_words
        for part in (
            (words[: len(question) + self.telling_words - 1], answer)
            if index_separately
            else (words,)
        ):
            if len(terms := hash_ngrams(part, self.term_words)):
                num_windows = max(len(terms) - overlap, 1)
                start_groups = np.array_split(
                    np.arange(num_windows),
                    math.ceil(num_windows / (self.stride - overlap)),
                )
                entry_terms += [
                    terms[starts[0] : starts[-1] + overlap + 1]
                    for starts in start_groups
                ]
        return entry_terms

    def words_found(self, part: np.ndarray, text: np.ndarray) -> int:
        """Count the words of a question or answer that are matched in ``text``."""
        if not (ngram_size := min(self.match_words, len(part))):
            return 0
        return np.count_nonzero(
            np.convolve(_shared_ngram_mask(part, text, ngram_size), np.ones(ngram_size))
        )

    def overlaps(
        self, question: np.ndarray, answer: np.ndarray, text: np.ndarray
    ) -> tuple | None:
        """Return the item, question and answer overlap ratios, or None if the item does not contaminate ``text``."""
        match_counts = [self.words_found(part, text) for part in (question, answer)]
        item_overlap = sum(match_counts) / (len(question) + len(answer))
        part_overlaps = [
            count / len(part) if len(part) else None
            for count, part in zip(match_counts, (question, answer))
        ]
        has_ngram_match = _shared_ngram_mask(
            np.concatenate([question, answer]), text, self.telling_words
        ).any()
        return (
            (item_overlap, *part_overlaps)
            if item_overlap >= self.min_overlap or has_ngram_match
            else None
        )


def _shared_ngram_mask(
    part: np.ndarray, text: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a boolean mask of the word n-grams in ``part`` that also occur in ``text``."""
    text_ngrams = set(hash_ngrams(text, ngram_size).tolist())
    return np.array(
        [ngram in text_ngrams for ngram in hash_ngrams(part, ngram_size).tolist()], bool
    )


def _min_window_weights(
    posting_ids: np.ndarray, entries: np.ndarray, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each entry's minimum weight fraction over windows of ``window_size`` terms, or 1 if the entry is shorter.

    ``posting_ids`` holds the posting index of each term of each entry, in text order. A term repeated within a window
    counts once, as it does in a query.
    """
    totals = np.bincount(entries, weights)
    entry_ids = entries[posting_ids]
    starts = np.arange(len(posting_ids) - window_size + 1)
    starts = starts[entry_ids[starts] == entry_ids[starts + window_size - 1]]
    window_weights = np.zeros(len(starts))
    min_weights = totals.copy()
    is_first_occurrence = np.ones(len(posting_ids), bool)
    for shift in range(window_size):
        if shift:
            is_first_occurrence[shift:] &= posting_ids[shift:] != posting_ids[:-shift]
        window_weights += (
            weights[posting_ids[starts + shift]] * is_first_occurrence[starts + shift]
        )
    np.minimum.at(min_weights, entry_ids[starts], window_weights)
    return min_weights / totals


class _IndexShard:
    """BM25 index over a subset of benchmark items, with their hashed words for verifying candidates."""

    def __init__(
        self,
        items: pa.Table,
        doc_freqs: pa.Table,
        entries: int,
        mean_length: float,
        config: ContaminationConfig,
    ):
        self.rule = config
        self.item_ids = items["item_id"].to_pylist()
        self.question_words = items["question_words"].to_numpy()
        words = items["words"].combine_chunks()
        item_entries = items["entries"].combine_chunks()
        self.words = words.flatten().to_numpy().view(np.uint64)
        self.offsets = lengths_to_offsets(words.value_lengths())
        self.stretches = config.stride * -(
            -np.diff(self.offsets) // (_CHECKS_PER_ITEM * config.stride)
        )
        self.item_of = np.repeat(np.arange(len(items)), item_entries.value_lengths())
        lengths = item_entries.flatten().value_lengths().to_numpy()
        occurrences = pa.table(
            {
                "entry": np.repeat(np.arange(len(lengths)), lengths),
                "term": item_entries.flatten().flatten(),
            }
        )
        postings = (
            occurrences.group_by(["entry", "term"])
            .aggregate([([], "count_all")])
            .join(doc_freqs, "term")
        )
        postings = postings.sort_by([("entry", "ascending"), ("term", "ascending")])
        entry, term, term_freq, doc_freq = (
            postings[name].to_numpy()
            for name in ("entry", "term", "count_all", "count")
        )
        weights = term_weights(
            term_freq, lengths[entry], doc_freq, entries, mean_length
        )
        posting_ids = np.empty(len(occurrences), np.int64)
        posting_ids[
            np.lexsort(
                (occurrences["term"].to_numpy(), occurrences["entry"].to_numpy())
            )
        ] = np.arange(len(term)).repeat(term_freq)
        min_weights = _min_window_weights(
            posting_ids, entry, weights, config.telling_terms
        )
        self.boosts = np.maximum((1 + 1e-9) * config.min_score / min_weights, 1)
        self.index = InvertedIndex.build(term, entry, weights, self.boosts[entry])

    @cached_property
    def _term_numbers(self) -> pd.Index:
        return pd.Index(self.index.terms)

    def _queries(self, words: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Return the start offset and term IDs of each passage whose score upper bound reaches the threshold."""
        stride = self.rule.stride
        term_ids = self._term_numbers.get_indexer(
            hash_ngrams(words, self.rule.term_words).view(np.int64)
        )
        positions = np.flatnonzero(term_ids >= 0)
        stride_bounds = np.bincount(
            positions // stride,
            self.index.term_max[term_ids[positions]],
            len(term_ids) // stride + 2,
        )
        starts = stride * np.flatnonzero(
            stride_bounds[:-1] + stride_bounds[1:] >= self.rule.min_score - 1e-9
        )
        passages = (
            (start, term_ids[start : start + 2 * stride]) for start in starts.tolist()
        )
        return [(start, np.unique(terms[terms >= 0])) for start, terms in passages]

    def _retrieved(self, words: np.ndarray) -> dict[tuple[int, int], float]:
        """Return the best score per candidate item and verification window, keyed by (item index, window start)."""
        scores = {}
        for start, query in self._queries(words):
            for entry, score in self.index.search(query, self.rule.min_score):
                item = self.item_of[entry]
                key = item, start - start % self.stretches[item]
                scores[key] = max(scores.get(key, 0.0), score / self.boosts[entry])
        return scores

    def leaks(self, text: str) -> list[tuple]:
        """Return the items that contaminate ``text``, each with the score and overlaps of its best-matching window."""
        words = hash_words(normalized_words(text))
        best_matches = {}
        for (item, start), score in self._retrieved(words).items():
            item_words = self.words[self.offsets[item] : self.offsets[item + 1]]
            margin = len(item_words) + self.rule.stride
            context = words[
                max(start - margin, 0) : start
                + self.stretches[item]
                + self.rule.stride
                + margin
            ]
            if overlaps := self.rule.overlaps(
                *np.split(item_words, [self.question_words[item]]), context
            ):
                match = (self.item_ids[item], score, *overlaps)
                best_matches[item] = max(
                    best_matches.get(item, match), match, key=lambda m: (m[2], m[1])
                )
        return list(best_matches.values())


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. The answer follows the last "?", or else the last newline."""
    text = btrim(sanitize_text(), lit(" \t\r\n"))
    after_question = substring_index(text, "?", -1)
    last_line = substring_index(text, "\n", -1)
    answer = (
        when(text.contains("?"), after_question)
        .when(text.contains("\n"), last_line)
        .otherwise("")
    )
    question = left(text, length(text) - length(answer))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _hash_items(items: DataFrame, config: ContaminationConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> tuple:
        hashed_columns = (
            [hash_words(normalized_words(text)) for text in batch[name].to_pylist()]
            for name in ("text", "answer")
        )
        item_parts = list(map(config.parts, *hashed_columns))
        pairs = [pair for parts in item_parts for pair in parts]
        return (
            batch["item_id"].take(
                np.repeat(np.arange(len(item_parts)), list(map(len, item_parts)))
            ),
            [np.concatenate(pair).view(np.int64) for pair in pairs],
            [len(question) for question, _ in pairs],
            [
                [entry.view(np.int64) for entry in config.entries(*pair)]
                for pair in pairs
            ],
        )

    distinct_items = items.select(
        col("item_id").cast("bigint").alias("item_id"),
        sanitize_text("question").alias("text"),
        sanitize_text("answer").alias("answer"),
    ).distinct()
    schema = "item_id bigint, words array<bigint>, question_words int, entries array<array<bigint>>"
    return materialize(
        map_slices(distinct_items, hash_batch, schema).where("size(entries) > 0")
    )


def _broadcast_shards(
    items: DataFrame, config: ContaminationConfig, shard_words: int
) -> list:
    """Build and broadcast index shards of about ``shard_words`` words, using benchmark-wide BM25 statistics."""
    hashed_items = _hash_items(items, config)
    size_cols = size("words"), size("entries"), size(flatten("entries"))
    num_words, num_entries, num_terms = hashed_items.agg(*map(F.sum, size_cols)).first()
    if not num_words:
        return []
    num_shards = math.ceil(num_words / shard_words)
    sharded_items = hashed_items.withColumn(
        "shard", pmod(xxhash64("item_id", "words"), lit(num_shards))
    )
    postings = sharded_items.select(
        "shard", explode(flatten(transform("entries", array_distinct))).alias("term")
    )
    doc_freqs = materialize(
        postings.groupBy("term").agg(
            F.count("*").alias("count"), collect_set("shard").alias("shards")
        )
    )
    shards = []
    for shard_id in range(num_shards):
        if len(shard_items := sharded_items.where(col("shard") == shard_id).toArrow()):
            shard_doc_freqs = (
                doc_freqs.where(array_contains("shards", shard_id))
                .drop("shards")
                .toArrow()
            )
            shards.append(
                broadcast_object(
                    items.sparkSession,
                    _IndexShard(
                        shard_items,
                        shard_doc_freqs,
                        num_entries,
                        num_terms / num_entries,
                        config,
                    ),
                )
            )
    return shards


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return a ``contaminated`` flag, the maximum ``overlap`` (0 if clean) and per-item ``leaks`` for each ``doc_id``.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. Matching ignores case, punctuation and
    whitespace. Null text is treated as empty, and an empty question or answer has a null overlap. Items with fewer than
    ``term_words`` words never match, duplicate items count once, and items without an ID are reported with a null ID.
    Empty documents are always clean, as are all documents if ``items`` is empty. Rows that share a ``doc_id`` are
    aggregated into one output row. ``shard_words`` does not affect the result.
    """
    texts = select_texts(docs)

    def search_shard(shard) -> DataFrame:
        def search_batch(batch: pa.RecordBatch) -> tuple:
            return batch["doc_id"], [
                shard.value.leaks(text) for text in batch["text"].to_pylist()
            ]

        return map_slices(
            texts, search_batch, f"doc_id bigint, leaks {_MATCH_ARRAY_TYPE}"
        )

    shard_results = [
        search_shard(shard) for shard in _broadcast_shards(items, config, shard_words)
    ]
    matches = reduce(
        DataFrame.union,
        shard_results
        or [texts.select("doc_id", array().cast(_MATCH_ARRAY_TYPE).alias("leaks"))],
    )
    leaks_col = sort_array(array_distinct(flatten(collect_set("leaks")))).alias("leaks")
    return (
        matches.groupBy("doc_id")
        .agg(leaks_col)
        .selectExpr(
            "doc_id",
            "size(leaks) > 0 AS contaminated",
            "coalesce(array_max(leaks.overlap), 0D) AS overlap",
            "leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents contaminated by any benchmark item, keeping all columns."""
    contaminated_ids = (
        find_contamination(docs, items, config).where("contaminated").select("doc_id")
    )
    return drop_null_ids(docs).join(contaminated_ids, "doc_id", "left_anti")
