"""Tests for Simple-8b, token files and byte-level BPE, using reference tokenizers and round trips."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabrisk.errors import InputError
from tabrisk.llm import queries, simple8b, word_cache
from tabrisk.llm.byte_bpe import BytePairCodec, parse_ranks
from tabrisk.llm.token_files import read_token_files, write_token_files
from tabrisk.llm.vocabularies import (
    SPLIT_PATTERN,
    split_at_safe_boundaries,
    vocabulary_path,
)
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, assign_ids, generate_text
from tests.support import collect_by_key, load, get_physical_plan

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\r\u00a0\u2003\u3000\x1c\x85'stlra1.!é你。，🙂", max_size=60
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def caching(tokenizer_file):
    return word_cache.CachingTokenizer(tokenizer_file)


@pytest.fixture(scope="module")
def encoding():
    ranks = parse_ranks(Path(vocabulary_path(queries.RANK_FILE)).read_bytes())
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_simple8b_uses_densest_selector_that_fits():
    words, _ = simple8b.encode(
        np.array(
            [0] * 360 + [1] * 60 + [5, 6, 7, 32767] + [50256, 1, 2] + [9], np.uint32
        )
    )
    assert (words >> 60).tolist() == [0, 1, 2, 12, 13, 15]
    assert words[3] == 12 << 60 | 32767 << 45 | 7 << 30 | 6 << 15 | 5


def test_simple8b_escapes_values_over_60_bits():
    words, _ = simple8b.encode(np.array([2**64 - 1, 3], np.uint64))
    assert words.tolist() == [2**64 - 1, 15, 15 << 60 | 3]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=25),
    st.randoms(use_true_random=True),
)
def test_simple8b_round_trips_with_full_and_range_decoding(runs, rng):
    values = np.array(
        [rng.getrandbits(bits) for bits, length in runs for _ in range(length)],
        np.uint64,
    )
    words, offsets = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(words), values)
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert np.array_equal(
        simple8b.decode_range(words, offsets, start, stop), values[start:stop]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_caching_tokenizer_matches_reference_tokenizer(caching, library_ids, texts):
    ids, offsets = caching.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_word_cache_resets_when_full(tokenizer_file, library_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_WORDS", 150)
    tokenizer = word_cache.CachingTokenizer(tokenizer_file)
    for text in (generate_text(seed, 100, 300) for seed in range(6)):
        assert tokenizer.encode(pa.array([text]))[0].tolist() == library_ids(text)
        assert len(tokenizer.known) <= 150


def test_rejects_normalizing_or_missing_tokenizers(tmp_path):
    for path in (vocabulary_path("word_bpe_49k.json"), str(tmp_path / "absent.json")):
        with pytest.raises(InputError):
            word_cache.CachingTokenizer(path)


def test_token_files_store_all_rows_in_order(
    spark, table, tmp_path, tokenizer_file, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "ab" * 40_000,
        *(generate_text(seed, 300) for seed in range(40)),
    ]
    rows = [
        *assign_ids(texts, first=-20, step=3),
        (7, "an id again"),
        (7, "an id again"),
    ]
    docs_df = table(
        [(*row, 1, "x") for row in [*reversed(rows), (None, "no id")]],
        f"{DOCS_SCHEMA}, start int, part string",
    )
    write_token_files(docs_df, tokenizer_file, str(tmp_path), end_id=50256, parts=3)

    expected, offset = [], 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*library_ids(text), 50256]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert (
        sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == expected
    )
    for min_id, max_id in ((14, 60), (2, 2), (60, 14)):
        actual = read_token_files(
            spark, str(tmp_path), doc_range=(min_id, max_id)
        ).collect()
        assert sorted(map(tuple, actual)) == [
            row for row in expected if min_id <= row[0] <= max_id
        ]

    segments = pa.concat_tables(
        map(pq.read_table, sorted(tmp_path.glob("*/segments/*.parquet")))
    ).to_pydict()
    assert [doc_id for doc_ids in segments["doc_ids"] for doc_id in doc_ids] == [
        row[0] for row in expected
    ]
    assert sum(map(len, segments["words"])) < 2 * offset


def test_empty_input_writes_empty_token_files(spark, table, tmp_path, tokenizer_file):
    write_token_files(table([], DOCS_SCHEMA), tokenizer_file, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_packed_token_ids_checksums_match_reference_tokenizer(
    spark, small, library_ids
):
    actual = collect_by_key(queries.packed_token_ids(spark, small), "doc_id")
    offset = 0
    for doc in load(small, "documents").sort_values("doc_id").itertuples():
        ids = np.array([*library_ids(doc.text), 0], "<u4")
        assert tuple(actual.pop(doc.doc_id)) == (
            doc.doc_id,
            offset,
            len(ids),
            zlib.crc32(ids),
        )
        offset += len(ids)
    assert not actual


@settings(deadline=None, database=None, max_examples=500)
@given(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 8))
def test_split_at_safe_boundaries_preserves_regex_matches(text, size):
    matches = [
        match
        for chunk in split_at_safe_boundaries(text, size)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_bpe_matches_tiktoken_and_round_trips(spark, table, encoding):
    rows = [
        *assign_ids(
            [
                *EDGE_CASE_TEXTS,
                generate_text(2, 50_000),
                "ab" * 20_000,
                "你好" * 9_000,
                " " * 5_000,
            ]
        ),
        (3, "one"),
    ]
    codec = BytePairCodec(spark, vocabulary_path(queries.RANK_FILE), piece_chars=16)
    encoded_df = codec.encode(
        table(
            [(*row, 0) for row in [*rows, (None, "no id")]], f"{DOCS_SCHEMA}, ids int"
        )
    )
    actual = sorted(
        map(tuple, encoded_df.withColumn("decoded", codec.decode("ids")).collect())
    )
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert actual == sorted(
        (doc_id, len(ids), ids, raw_bytes) for doc_id, ids, raw_bytes in expected
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert codec.encode(table([], DOCS_SCHEMA)).collect() == []


def test_bpe_round_trips_long_whitespace_run(spark, table):
    codec = BytePairCodec(spark, vocabulary_path(queries.RANK_FILE))
    text = "a" + " " * 1_100_000 + "b"
    assert (
        codec.encode(table([(1, text)], DOCS_SCHEMA))
        .select(codec.decode("ids"))
        .first()[0]
        == text.encode()
    )


def test_bpe_decode_returns_raw_bytes_or_null(spark, table, encoding):
    partial_utf8_token = encoding.encode_single_token(b"\xe4")
    ids_df = table(
        [([partial_utf8_token],), ([],), (None,), ([1, None],), ([50256],), ([-1],)],
        "ids array<int>",
    )
    decoded_df = ids_df.select(
        BytePairCodec(spark, vocabulary_path(queries.RANK_FILE)).decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"\xe4",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    codec = BytePairCodec(spark, vocabulary_path(queries.RANK_FILE))
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        codec.encode(docs_df).select(codec.decode("ids")).first()[0].decode()
        == "a\ufffdb"
    )


def test_bpe_round_trip_checksums_match_tiktoken(spark, small, encoding):
    def build_expected_row(doc) -> tuple:
        ids = np.array(encoding.encode_ordinary(doc.text), "<u4")
        return (
            doc.doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )

    actual = sorted(map(tuple, queries.bpe_round_trip(spark, small).collect()))
    assert actual == sorted(
        map(build_expected_row, load(small, "documents").itertuples())
    )
