"""Text normalisation shared by deduplication and decontamination. Character offsets are preserved."""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabrisk.llm.corpus import to_binary_array, byte_view


def _normalize_char(character: str) -> str:
    category = unicodedata.category(character)
    if character == "\n" or category == "Cs":
        return character
    return character.lower()[0] if category[0] in "LMN" else " "


_NORMALIZATION_TABLE = np.array(
    [ord(_normalize_char(chr(code))) for code in range(1 << 16)], dtype="<u2"
)
_ASCII_NORMALIZATION_TABLE = bytes(
    [*_NORMALIZATION_TABLE[:128].tolist(), *range(128, 256)]
)
_ASCII_ALNUM_PATTERN = re.compile("[0-9A-Za-z]")


def normalize_text(text: str) -> str:
    """Lowercase the text and replace everything except letters, combining marks, digits and line feeds with spaces.

    The length is unchanged, so offsets remain valid. Characters outside the Basic Multilingual Plane are left as is.
    """
    return (
        _NORMALIZATION_TABLE.take(np.frombuffer(text.encode("utf-16-le"), "<u2"))
        .tobytes()
        .decode("utf-16-le")
    )


def normalized_words(text: str) -> list[bytes]:
    """Return the words of the normalised text as UTF-8 bytes."""
    return normalize_text(text).encode().split()


def normalized_lines(text: str) -> list[bytes]:
    """Return each line as its normalised words joined by single spaces."""
    normalized = normalize_text(text).encode()
    while len(collapsed := normalized.replace(b"  ", b" ")) < len(normalized):
        normalized = collapsed
    return [line.strip() for line in normalized.split(b"\n")]


def has_words(line: str) -> bool:
    """Return whether the normalised line contains anything other than spaces."""
    return bool(
        line and (_ASCII_ALNUM_PATTERN.search(line) or normalized_lines(line)[0])
    )


def _normalized_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the normalised texts. A multi-byte character may become several spaces."""
    content, offsets = byte_view(texts)
    non_ascii_indices = np.flatnonzero(content >= 0x80)
    codes = np.frombuffer(
        content[non_ascii_indices].tobytes().decode().encode("utf-16-le"), "<u2"
    )
    normalized_codes = _NORMALIZATION_TABLE.take(codes)
    old_widths, new_widths = (
        np.uint8(1) + (code_units >= 0x80) + (code_units >= 0x800)
        for code_units in (codes, normalized_codes)
    )
    is_space = normalized_codes == ord(" ")
    if ((old_widths != new_widths) & ~is_space).any():
        return byte_view(
            pa.array(
                [normalize_text(text) for text in texts.to_pylist()], pa.large_string()
            )
        )
    normalized = np.frombuffer(
        bytearray(content).translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    replacements = (
        np.repeat(normalized_codes, np.where(is_space, old_widths, 1))
        .tobytes()
        .decode("utf-16-le")
    )
    normalized[non_ascii_indices] = np.frombuffer(replacements.encode(), np.uint8)
    return normalized, offsets


def extract_nonempty_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the non-empty :func:`normalized_lines` of all ``texts``, with the text index and line number of each."""
    normalized, offsets = _normalized_bytes(texts)
    newlines = np.flatnonzero(normalized == ord("\n"))
    line_offsets = np.sort(np.append(offsets, newlines + 1))
    first_line_indices = np.searchsorted(newlines, offsets) + np.arange(len(offsets))
    keep_mask = normalized > ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    lines = to_binary_array(
        normalized[keep_mask],
        line_offsets - np.searchsorted(np.flatnonzero(~keep_mask), line_offsets),
    )
    lines = pc.ascii_trim_whitespace(lines.view(pa.large_string()))
    nonempty_indices = np.flatnonzero(pc.binary_length(lines))
    rows = np.searchsorted(first_line_indices, nonempty_indices, "right") - 1
    return (
        lines.take(nonempty_indices),
        rows,
        nonempty_indices - first_line_indices[rows],
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return an order-sensitive hash of each n-gram of ``length`` word hashes, built recursively from shorter ones."""
    if length <= 1:
        return hashes.copy()
    suffix_length = 1 if length % 2 else length // 2
    prefix_hashes = (
        hash_ngrams(hashes, length - suffix_length) if length > 2 else hashes
    )
    ngram_hashes = prefix_hashes[:-suffix_length] * np.uint64(
        pow(0x9E3779B97F4A7C15, suffix_length, 1 << 64)
    )
    ngram_hashes += (hashes if length % 2 else prefix_hashes)[length - suffix_length :]
    return ngram_hashes
