"""Tests for PPM and the unigram baseline against textbook, symbol-by-symbol reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tabrisk.llm import queries
from tabrisk.llm.count_models import score_texts
from tabrisk.llm.ppm import train_ppm
from tabrisk.llm.unigram import train_unigram
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, assign_ids, generate_text
from tests.support import collect_by_key, load, get_physical_plan

END_TOKEN = "end"


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, symbol in (event for text in texts for event in self.events(text)):
            for backoff in range(order + 1):
                self.followers[context[backoff:]][symbol] += 1

    def events(self, text):
        symbols = (*["start"] * self.order, *(text or "").encode(), END_TOKEN)
        return [
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                candidate: n
                for candidate, n in self.followers.get(context[backoff:], {}).items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return escape_prob / (255 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def compute_baseline_scores(counts, text):
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((count + 0.1) / denominator) for count in token_counts),
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cadabra bar"], 2)
    for context in (tuple(b"ra"), tuple(b"za"), tuple(b"zz"), ("start", "start")):
        assert sum(
            model.probability(context, symbol) for symbol in (*range(254), END_TOKEN)
        ) == pytest.approx(1)


def test_escape_and_exclusion_match_manual_calculation(table):
    # The training symbols are a, a, b and the end token. For "b", the start context escapes (1/2), then the empty
    # context gives 1/4 with "a" excluded. The end token follows "b" with probability 1/2.
    scored = score_texts(
        table([(1, "b")], DOCS_SCHEMA),
        [train_ppm(table([(0, "aab")], DOCS_SCHEMA), order=1)],
    ).first()
    assert (scored.n_symbols, 10**scored.score) == (2, pytest.approx(1 / 16))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_edge_case_scores_match_reference_models(table, order):
    train_texts = [
        *EDGE_CASE_TEXTS[::2],
        *(generate_text(seed, 80, 40) for seed in range(8)),
        "one",
        "one",
    ]
    rows = [
        *assign_ids([*EDGE_CASE_TEXTS, generate_text(20, 3_000, 60), "z" * 2_000]),
        (3, "one"),
    ]
    train_df = table(assign_ids(train_texts), DOCS_SCHEMA)
    docs_df = table(
        [(*row, 0, "k") for row in [*rows, (None, "no id")]],
        f"{DOCS_SCHEMA}, chunk int, score string",
    )
    actual = sorted(
        score_texts(
            docs_df,
            [train_unigram(train_df), train_ppm(train_df, order)],
            chunk_bytes=700,
        ).collect()
    )
    model = ReferencePpm(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert len(actual) == len(rows)
    for row, (doc_id, text) in zip(
        actual, sorted(rows, key=lambda doc: doc[0]), strict=True
    ):
        expected = (
            doc_id,
            *compute_baseline_scores(counts, text),
            len(model.events(text)),
            model.score(text),
        )
        assert tuple(row) == pytest.approx(expected)


def test_scores_multi_megabyte_text_without_truncation(table):
    docs_df = table([(1, "ab" * 1_500_000)], DOCS_SCHEMA)
    num_pairs = 1_500_000
    scored = score_texts(docs_df, [train_ppm(docs_df, order=1)]).first()
    log_prob_after_a = num_pairs * math.log10(num_pairs / (num_pairs + 1))
    log_prob_after_b = (num_pairs - 1) * math.log10((num_pairs - 1) / (num_pairs + 2))
    assert scored.n_symbols == 2 * num_pairs + 1
    assert scored.score == pytest.approx(
        math.log10(1 / 2)
        + log_prob_after_a
        + log_prob_after_b
        - math.log10(num_pairs + 2)
    )


def test_handles_empty_tables(table):
    empty_df = table([], DOCS_SCHEMA)
    models = [train_unigram(empty_df), train_ppm(empty_df)]
    assert score_texts(empty_df, models).collect() == []
    scored = score_texts(table([(1, "ab")], DOCS_SCHEMA), models).first()
    assert tuple(scored) == pytest.approx((1, 2, 0, 0.0, 3, -3 * math.log10(255)))


def test_query_trains_on_90_percent_split_and_reuses_exchange(spark, small):
    docs = load(small, "documents")
    docs["held_out"] = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in docs.doc_id
    ]
    train_texts = docs.text[~docs.held_out]
    model = ReferencePpm(train_texts, 4)
    counts = Counter(token for text in train_texts for token in tokens(text))
    result_df = queries.ppm_scores(spark, small)
    rows_by_id = collect_by_key(result_df, "doc_id")
    assert len(rows_by_id) == len(docs)
    for doc in docs.itertuples():
        row = rows_by_id[doc.doc_id]
        assert (row.held_out, row.train_tokens) == (doc.held_out, counts.total())
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            compute_baseline_scores(counts, doc.text)
        )
        assert not doc.held_out or row.score == pytest.approx(model.score(doc.text))
    assert "ReusedExchange" in get_physical_plan(result_df)
