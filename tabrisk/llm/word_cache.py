"""A caching wrapper around the ``tokenizers`` library that encodes each distinct word only once."""

import json
import string
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabrisk.errors import InputError
from tabrisk.llm.corpus import to_binary_array, byte_view, lengths_to_offsets
from tabrisk.llm.vocabularies import read_vocabulary, split_at_safe_boundaries

# Per-worker limits on the number of cached words and their size in bytes. A full cache evicts its newer half, since
# the oldest entries include the most common words.
CACHE_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_MAX_CHUNKS = 256

_BYTES_PER_CALL = 1 << 14

# Byte class flags: ASCII whitespace, ASCII punctuation, ASCII alphanumerics, and UTF-8 lead bytes that can never start
# a whitespace character.
_BLANK = 1
_MARK = 2
_ALPHANUMERIC = 4
_VISIBLE = 8
_BYTE_CLASS_TABLE = bytes(
    _BLANK * (chr(byte) in string.whitespace)
    | _MARK * (chr(byte) in string.punctuation)
    | _ALPHANUMERIC * bytes([byte]).isalnum()
    | _VISIBLE * (byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3))
    for byte in range(256)
)


class CachingTokenizer:
    """A byte-level BPE tokenizer that produces the same ids as encoding whole texts with ``tokenizers``.

    Certain pairs of adjacent bytes always belong to different tokens, so the *words* between these boundaries can be
    encoded independently and cached. Special token strings are treated as ordinary text.
    """

    def __init__(self, path: str):
        self.definition = read_vocabulary(path).decode()
        self.known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_at_spaces = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        rewrites_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        if (
            not splits_at_spaces
            or rewrites_text
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, batching words that concatenate safely and splitting ids by byte length."""
        content, word_offsets = byte_view(words)
        needs_new_batch = ~_find_word_boundaries(content)[word_offsets[:-1]]
        batch_starts = np.flatnonzero(
            needs_new_batch
            | (np.diff(word_offsets[:-1] // _BYTES_PER_CALL, prepend=-1) > 0)
        )
        texts = (
            content[start:end].tobytes().decode()
            for start, end in pairwise([*word_offsets[batch_starts], len(content)])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for text in texts
            for chunk in split_at_safe_boundaries(text)
        )
        ids = np.concatenate(
            [
                np.empty(0, "<u4"),
                *(np.array(encoding.ids, "<u4") for encoding in encodings),
            ]
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(content):
            raise InputError("The tokenizer does not have a token for every byte")
        return to_binary_array(ids, 4 * np.searchsorted(token_offsets, word_offsets))

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        """Return each word's packed ids. The cache is an Arrow table, which uses far less memory than a dict."""
        indices = pc.index_in(self.known["word"], distinct)
        hits = indices.drop_null().to_numpy()
        cached_ids = self.known["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(distinct)), hits)
        new_entries = pa.table(
            {"word": (words := distinct.take(misses)), "ids": self._ask_library(words)}
        )
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
            )
        )
        packed = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return packed.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, entries: pa.Table) -> None:
        capacity = max(CACHE_WORDS - len(entries), 0)
        self.known = pa.concat_tables(
            [
                (
                    self.known
                    if len(self.known) <= capacity
                    else self.known[: capacity // 2]
                ),
                entries,
            ]
        )
        if self.known["word"].num_chunks > _MAX_CHUNKS:
            self.known = self.known.combine_chunks()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, and each text's offset followed by the total token count."""
        content, text_offsets = byte_view(texts)
        is_boundary = _find_word_boundaries(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        packed, packed_offsets = byte_view(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed.view("<u4"),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, from 0 to ``len(content)``, at which a split cannot change tokenisation."""
    byte_classes = np.frombuffer(
        content.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (before == _ALPHANUMERIC) & (after == _MARK)
    is_boundary[1:-1] |= (before & (_ALPHANUMERIC | _MARK) > 0) & (after == _BLANK)
    is_boundary[:-2] |= (content[:-1] == ord(" ")) & (after > _BLANK)
    return is_boundary
