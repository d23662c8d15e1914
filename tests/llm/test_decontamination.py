"""Tests for block-max WAND against exhaustive scoring, and for contamination detection on synthetic data."""

import math

import numpy as np
import pytest

from tabrisk.llm import queries
from tabrisk.llm.bm25 import InvertedIndex, term_weights
from tabrisk.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    split_questions_and_answers,
)
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, assign_ids, generate_text
from tests.support import collect_by_key, load

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def collect_leaked_item_ids(df):
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in df.collect()
        if row.contaminated
    }


def test_bm25_weight_matches_manual_calculation():
    weight = term_weights(
        np.array([2]), np.array([30]), np.array([3]), entries=10, mean_length=20
    )
    assert weight[0] == pytest.approx(
        math.log(1 + 7.5 / 3.5) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 1.5))
    )


@pytest.mark.parametrize("threshold", [0.05, 0.31, 0.62, 0.93])
def test_search_returns_exactly_the_entries_above_threshold(threshold):
    rng = np.random.default_rng(1)
    weights = rng.uniform(0.1, 3, (600, 40)) * (
        rng.random((600, 40)) < 0.9 / np.arange(1, 41) ** 0.7
    )
    weights[:, 0] += 0.01
    entries, terms = np.nonzero(weights)
    index = InvertedIndex.build(terms, entries, weights[entries, terms])
    hits = 0
    for query_size in [*range(41)] * 2:
        query = rng.choice(40, query_size, replace=False)
        scores = weights[:, query].sum(axis=1) / weights.sum(axis=1)
        expected = {
            entry: scores[entry]
            for entry in np.flatnonzero(scores >= threshold).tolist()
        }
        assert dict(index.search(query, threshold)) == pytest.approx(expected)
        hits += len(expected)
    assert hits


def test_splits_items_into_question_and_answer(table):
    texts = ["Why? How? Thus.", "First\nsecond\nlast\n", "Only this.", "Open?", None]
    actual = split_questions_and_answers(
        table(assign_ids(texts), "item_id bigint, text string")
    ).collect()
    expected = [
        ("Why? How?", " Thus."),
        ("First\nsecond\n", "last"),
        ("Only this.", ""),
        ("Open?", ""),
        ("", ""),
    ]
    assert [(row.question, row.answer) for row in actual] == expected


@pytest.mark.parametrize(
    ("term_words", "shard_words"), [(3, 1_000_000), (3, 900), (1, 1_000_000)]
)
def test_detects_items_at_every_offset(table, term_words, shard_words):
    items = [
        (
            item_id,
            generate_text(1000 + item_id, 5 + 7 * item_id),
            generate_text(2000 + item_id, item_id),
        )
        for item_id in range(25)
    ]
    texts = [
        f"{generate_text(i, i)} {' '.join(items[i % 25][1:])} {generate_text(-i, 40 * (i % 2))}"
        for i in range(140)
    ]
    texts += [generate_text(500 + seed, 300) for seed in range(20)]
    result_df = find_contamination(
        table(assign_ids(texts), DOCS_SCHEMA),
        table(items, ITEMS_SCHEMA),
        ContaminationConfig(term_words),
        shard_words,
    )
    assert collect_leaked_item_ids(result_df) == {i: [i % 25] for i in range(140)}


def test_verifies_question_and_answer_overlap_separately(table):
    question = generate_text(1, 30)
    answer = generate_text(2, 40)
    words = f"{question} {answer}".split()
    reworded = " ".join(
        "other" if i % 10 == 9 else word for i, word in enumerate(words)
    )
    separated_trigrams = " x ".join(
        " ".join(question.split()[start : start + 3]) for start in range(28)
    )
    texts = [
        f"{question.upper().replace(' ', ',  ')}?\n{answer}",
        question,
        answer,
        reworded,
        question[:60],
        separated_trigrams,
    ]
    rows_by_id = collect_by_key(
        find_contamination(
            table(assign_ids(texts), DOCS_SCHEMA),
            table([(5, question, answer)], ITEMS_SCHEMA),
        ),
        "doc_id",
    )
    overlaps = [
        [
            (leak.question_overlap, leak.answer_overlap)
            for leak in rows_by_id[doc_id].leaks
        ]
        for doc_id in range(6)
    ]
    assert overlaps == [[(1, 1)], [(1, 0)], [(0, 1)], [(0.9, 0.9)], [], []]
    assert (
        rows_by_id[0].leaks[0].score,
        rows_by_id[1].overlap,
        rows_by_id[5].overlap,
    ) == pytest.approx((1, 3 / 7, 0))


def test_flags_13_gram_but_not_12_gram_matches(table):
    words = generate_text(1, 60).split()
    ngrams = [
        " ".join(words[start : start + length])
        for length in (13, 12)
        for start in range(47)
    ]
    texts = [
        f"{generate_text(100 + i, i)} {ngram} {generate_text(300 + i, 70)}"
        for i, ngram in enumerate(ngrams)
    ]
    result_df = find_contamination(
        table(assign_ids(texts), DOCS_SCHEMA),
        table([(5, " ".join(words), "")], ITEMS_SCHEMA),
    )
    assert collect_leaked_item_ids(result_df) == dict.fromkeys(range(47), [5])


@pytest.mark.parametrize("question_words", [130, 124, 70])
def test_detects_13_grams_across_chunk_and_answer_boundaries(table, question_words):
    words = generate_text(1, 130).split()
    ngrams = [
        " ".join(words[start : start + length])
        for length in (13, 12)
        for start in range(118)
    ]
    texts = [
        f"{generate_text(200 + i, i)} {ngram} {generate_text(600 + i, 70)}"
        for i, ngram in enumerate(ngrams)
    ]
    items_df = table(
        [(5, " ".join(words[:question_words]), " ".join(words[question_words:]))],
        ITEMS_SCHEMA,
    )
    assert collect_leaked_item_ids(
        find_contamination(table(assign_ids(texts), DOCS_SCHEMA), items_df)
    ) == dict.fromkeys(range(118), [5])


@pytest.mark.parametrize("quote", [generate_text(1, 13), "again " * 13])
def test_low_weight_13_gram_matches_every_item_containing_it(table, quote):
    items = [
        (
            i,
            f"{generate_text(10 + i, 53)} {quote if i < 9 else generate_text(300 + i, 13)}",
            "",
        )
        for i in range(200)
    ]
    assert collect_leaked_item_ids(
        find_contamination(table([(0, quote)], DOCS_SCHEMA), table(items, ITEMS_SCHEMA))
    ) == {0: list(range(9))}


def test_splitting_a_long_item_loses_no_matches(table):
    question = generate_text(1, 70).split()
    answer = generate_text(2, 50).split()
    ngrams = [
        " ".join(words[start : start + 13])
        for words in (question, answer)
        for start in range(len(words) - 12)
    ]
    items_df = table([(5, " ".join(question), " ".join(answer))], ITEMS_SCHEMA)
    leaks_by_doc = collect_leaked_item_ids(
        find_contamination(
            table(assign_ids([*ngrams, generate_text(3, 200)]), DOCS_SCHEMA),
            items_df,
            ContaminationConfig(item_words=30),
        )
    )
    assert {
        doc_id: set(item_ids) for doc_id, item_ids in leaks_by_doc.items()
    } == dict.fromkeys(range(len(ngrams)), {5})


def test_detects_full_and_suffix_matches_of_item_larger_than_shard(table):
    words = [f"w{i}" for i in range(120_000)]
    docs_df = table(
        assign_ids([" ".join(words), " ".join(words[-13:]), generate_text(1, 200)]),
        DOCS_SCHEMA,
    )
    result_df = find_contamination(
        docs_df, table([(5, " ".join(words), None)], ITEMS_SCHEMA), shard_words=100_000
    )
    overlaps = {row.doc_id: row.overlap for row in result_df.collect()}
    assert overlaps == pytest.approx({0: 1, 1: 13 / 60_000, 2: 0})


def test_handles_edge_case_rows_and_empty_tables(table):
    question = generate_text(1, 20)
    answer = generate_text(2, 20)
    items_df = table(
        [
            (1, question, None),
            (1, question, None),
            (None, None, answer),
            (3, "one", ""),
            (4, None, None),
        ],
        ITEMS_SCHEMA,
    )
    rows = [
        *assign_ids([*EDGE_CASE_TEXTS, f"{generate_text(3, 300_000)} {question}"]),
        (20, answer),
        (20, answer),
        (None, question),
    ]
    docs_df = table([(*row, "x") for row in rows], f"{DOCS_SCHEMA}, leaks string")
    result_df = find_contamination(docs_df, items_df)
    assert collect_leaked_item_ids(result_df) == {len(EDGE_CASE_TEXTS): [1], 20: [None]}
    assert result_df.count() == len(EDGE_CASE_TEXTS) + 2
    assert sorted(map(tuple, drop_contaminated(docs_df, items_df).collect())) == [
        (*row, "x") for row in assign_ids(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_leaked_item_ids(find_contamination(docs_df, table([], ITEMS_SCHEMA)))
        == {}
    )
    assert (
        collect_leaked_item_ids(
            find_contamination(docs_df, table([(4, None, "")], ITEMS_SCHEMA))
        )
        == {}
    )
    assert find_contamination(table([], DOCS_SCHEMA), items_df).collect() == []


def test_query_flags_documents_sharing_long_ngrams_with_an_item(spark, medium):
    def extract_ngrams(text):
        words = text.lower().split()
        return {tuple(words[start : start + 8]) for start in range(len(words) - 7)}

    item_ngrams = {
        item.item_id: extract_ngrams(item.text)
        for item in load(medium, "benchmark").itertuples()
    }
    doc_ngrams = {
        doc.doc_id: extract_ngrams(doc.text)
        for doc in load(medium, "documents").itertuples()
    }
    expected = {
        doc_id: sorted(
            item_id for item_id in item_ngrams if item_ngrams[item_id] & ngrams
        )
        for doc_id, ngrams in doc_ngrams.items()
    }
    assert (
        collect_leaked_item_ids(queries.benchmark_leaks(spark, medium))
        == {doc_id: item_ids for doc_id, item_ids in expected.items() if item_ids}
        != {}
    )
