"""Text features for the quality model. All features are language-independent and computed over the whole text."""

import math
import string
import zlib

import numpy as np
import pyarrow as pa

from tabrisk.llm.normalize import hash_ngrams, hash_words

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes": b"\"'()-",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+<>@[]^`{}",
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
    "compressed_size",
)


def _duplicate_ratio(values: np.ndarray) -> float:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1]) / (
        len(values) or 1
    )


def _extract_text_features(text: bytes) -> list[float]:
    words = text.lower().split()
    hashes = hash_words(words)
    num_words = len(words) or 1
    num_bytes = len(text) or 1
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = np.unique(hashes, return_counts=True)[1]
    class_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / num_bytes
    )
    return [
        *np.sqrt(class_ratios),
        math.log(num_words),
        math.log1p(word_lengths.sum() / num_words),
        np.count_nonzero(word_lengths <= 3) / num_words,
        np.count_nonzero(word_lengths > 20) / num_words,
        (len(words) - len(word_counts)) / num_words,
        (word_counts.max(initial=1) - 1) / num_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
        _duplicate_ratio(hash_ngrams(hashes, 2)),
        _duplicate_ratio(hash_ngrams(hashes, 5)),
        _duplicate_ratio(
            hash_words([line for line in text.split(b"\n") if line.strip()])
        ),
        min(len(zlib.compress(text, 1)) / num_bytes, 1.0),
    ]


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in :data:`FEATURES`."""
    return np.array(
        [
            _extract_text_features(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    ).reshape(-1, len(FEATURES))
