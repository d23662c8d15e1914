"""Tests for line, paragraph and passage deduplication."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tabrisk.llm import queries, unit_dedup
from tabrisk.llm.normalize import normalize_text
from tabrisk.llm.unit_dedup import remove_duplicate_units
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assign_ids,
    generate_text,
    remove_spans,
)
from tests.support import collect_by_key, load


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_normalization_preserves_character_offsets():
    assert normalize_text("İß-É\t🙂,\n“Σ”") == "iß é 🙂 \n σ "
    assert all(
        len(normalize_text(text)) == len(text) for text in filter(None, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_keeps_first_occurrence_of_each_unit(table, unit, separator):
    rng = random.Random(1)
    pool = [
        f"{generate_text(seed, 3)}{' ' if unit == 'line' else chr(10)}{generate_text(seed % 4, 2)}"
        for seed in range(40)
    ]
    formatters = [str, str.upper, lambda text: f"  «{text.replace(' ', ',  ')}»!"]
    units_by_doc = [
        [rng.choice(formatters)(rng.choice(pool)) for _ in range(6)] for _ in range(25)
    ]
    docs_df = table(
        assign_ids(
            [
                "".join(unit_text + separator for unit_text in doc_units)
                for doc_units in units_by_doc
            ]
        )[::-1],
        DOCS_SCHEMA,
    )
    actual = collect_by_key(
        remove_duplicate_units(docs_df, unit, min_words=1, passage_words=None), "doc_id"
    )
    seen = set()
    for doc_id, doc_units in enumerate(units_by_doc):
        expected_text = ""
        for unit_text in doc_units:
            expected_text += (
                "" if tuple(words(unit_text)) in seen else unit_text + separator
            )
            seen.add(tuple(words(unit_text)))
        assert actual[doc_id].text == expected_text


def test_detects_duplicate_passage_at_any_offset(table):
    texts = [generate_text(100 + seed, 50) for seed in range(30)]
    texts += [
        f"É🙂 {generate_text(seed, seed)} {texts[seed].upper()} {generate_text(50 + seed, 30)}"
        for seed in range(30)
    ]
    actual = collect_by_key(
        remove_duplicate_units(table(assign_ids(texts), DOCS_SCHEMA)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].text == remove_spans(text, actual[doc_id].removed)
        removed_passages = [
            text[start:end].strip().lower() for start, end in actual[doc_id].removed
        ]
        assert len(removed_passages) == (doc_id >= 30)
        assert all(
            passage in texts[doc_id - 30] and len(words(passage)) >= 40
            for passage in removed_passages
        )


def test_fully_removes_inline_duplicates_of_at_least_40_words(table):
    lengths = range(38, 60)
    originals = [
        f"{generate_text(100 + size, 25)} {generate_text(size, size)} {generate_text(200 + size, 25)}"
        for size in lengths
    ]
    with_duplicates = [
        f"{generate_text(300 + size, 25)} {generate_text(size, size)} {generate_text(400 + size, 25)}"
        for size in lengths
    ]
    deduplicated = [
        f"{generate_text(300 + size, 25)} {generate_text(400 + size, 25)}"
        for size in lengths
    ]
    actual = (
        remove_duplicate_units(
            table(assign_ids([*originals, *with_duplicates]), DOCS_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        *originals,
        *with_duplicates[:2],
        *deduplicated[2:],
    ]


def test_removes_short_lines_only_within_duplicate_passages(table):
    passage = f"{generate_text(1, 25)}\nYes.\n{generate_text(2, 25)}\n"
    texts = [
        f"All rights reserved.\n{passage}",
        f"All rights reserved.\n{generate_text(3, 60)}\n{passage}The end",
    ]
    actual = collect_by_key(
        remove_duplicate_units(table(assign_ids(texts), DOCS_SCHEMA)), "doc_id"
    )
    assert [actual[0].text, actual[1].text] == [texts[0], texts[1].replace(passage, "")]
    assert actual[1].removed_chars == len(passage)


def test_window_length_line_is_not_its_own_duplicate(table):
    texts = [
        "\n".join(generate_text(20 * seed + line, 40) for line in range(20))
        for seed in range(5)
    ]
    assert not any(
        row.removed
        for row in remove_duplicate_units(
            table(assign_ids(texts), DOCS_SCHEMA)
        ).collect()
    )


def test_rank_takes_precedence_over_doc_id(table):
    text = generate_text(1, 60)
    docs_df = table(
        [(1, text, None), (2, text, 9), (3, text, 5), (4, text, 5)],
        f"{DOCS_SCHEMA}, rank int",
    )
    actual = remove_duplicate_units(docs_df, rank=col("rank")).collect()
    assert {row.doc_id: row.text for row in actual} == {1: "", 2: "", 3: text, 4: ""}


def test_handles_edge_case_rows_and_column_name_collisions(table):
    long_text = generate_text(1, 200_000)
    rows = [
        *assign_ids([*EDGE_CASE_TEXTS, f"{long_text}\n{long_text}", "ONE!"]),
        (4, "Two WORDS"),
    ]
    docs_df = table(
        [(*row, 7, "x", "y") for row in [*rows, (None, "one")]],
        f"{DOCS_SCHEMA}, unit int, removed string, _ string",
    )
    result_df = remove_duplicate_units(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "unit",
        "removed",
        "_",
        "removed_chars",
    ]
    expected = [
        *assign_ids([*(text or "" for text in EDGE_CASE_TEXTS), f"{long_text}\n", ""]),
        (4, "Two WORDS"),
    ]
    assert sorted(
        (row.doc_id, row.text, row.unit) for row in result_df.collect()
    ) == sorted((*row, 7) for row in expected)
    assert remove_duplicate_units(table([], DOCS_SCHEMA)).collect() == []


def test_removes_only_duplicates_and_detects_all_long_duplicates(spark, small):
    actual = collect_by_key(queries.repeated_passages(spark, small), "doc_id")
    seen = set()
    for doc in load(small, "documents").sort_values("doc_id").itertuples():
        matches, spans = (
            list(re.finditer(r"[^\W_]+", doc.text.lower())),
            actual[doc.doc_id].removed,
        )
        removed_mask = [
            any(start <= match.start() < end for start, end in spans)
            for match in matches
        ]
        doc_words, duplicate_positions = [match[0] for match in matches], set()
        ranges = [
            (offset, offset + length)
            for length in (40, 50)
            for offset in range(len(doc_words) - length + 1)
        ]
        offset = 0
        for line in doc.text.split("\n"):
            ranges.append((offset, offset := offset + len(words(line))))
        for offset, stop in sorted(set(ranges)):
            if tuple(doc_words[offset:stop]) in seen:
                duplicate_positions.update(range(offset, stop))
                assert stop - offset < 50 or sum(removed_mask[offset:stop]) >= 40
            seen.add(tuple(doc_words[offset:stop]))
        assert {
            position for position, is_removed in enumerate(removed_mask) if is_removed
        } <= duplicate_positions
    assert any(row.removed for row in actual.values())


def test_shuffles_far_fewer_rows_than_words(table, monkeypatch):
    shuffled_dfs = []
    map_slices = unit_dedup.map_slices
    monkeypatch.setattr(
        unit_dedup,
        "map_slices",
        lambda *args: shuffled_dfs.append(map_slices(*args)) or shuffled_dfs[-1],
    )
    passage, prefix, suffix = (generate_text(seed, 2_000) for seed in range(3))
    result_df = remove_duplicate_units(
        table(
            assign_ids([passage, passage, f"{prefix} {passage} {suffix}"]), DOCS_SCHEMA
        )
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        passage,
        "",
        f"{prefix} {suffix}",
    ]
    assert sum(df.count() for df in shuffled_dfs) < 10_000 / 8


@pytest.mark.parametrize("width", [1, 9])
def test_overlapping_duplicate_removal_matches_brute_force(table, width):
    rng, seen, expected = random.Random(5), set(), []
    word_lists = [rng.choices("abc", k=rng.randint(10, 150)) for _ in range(60)]
    word_lists += [word_lists[0][3:] + word_lists[1], ["a"] * 50]
    for doc_words in word_lists:
        removed_positions = set()
        for start in range(len(doc_words) - width + 1):
            if (window := tuple(doc_words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        expected.append(
            [
                word
                for position, word in enumerate(doc_words)
                if position not in removed_positions
            ]
        )
    result_df = remove_duplicate_units(
        table(assign_ids(list(map(" ".join, word_lists))), DOCS_SCHEMA),
        "line",
        width,
        width,
    )
    assert [row.text.split() for row in sorted(result_df.collect())] == expected
