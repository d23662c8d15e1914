"""Tokenizer file loading, and text chunking that preserves byte-level BPE tokenisation."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

from tabrisk.errors import InputError, SizeLimitError

# Pre-tokenisation pattern for GPT-2-style byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Capped because the vocabulary is broadcast to every executor.
MAX_FILE_BYTES = 64 << 20

CHUNK_CHARS = 1 << 16

# A SPLIT_PATTERN match never continues from non-whitespace into whitespace, or from a letter or digit into punctuation.
# The character ranges (Latin, kana, Han) are explicit so they do not depend on the regex engine's Unicode version.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"\S(?=[ \t\r\n])|[0-9A-Za-zぁ-ゖ一-龥](?=[!-/:-@\[-`{-~、。，])"
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file on the driver. The file does not need to exist on the executors."""
    file = Path(path)
    if not file.is_file():
        raise InputError(f"The tokenizer file was not found at {path}")
    if file.stat().st_size > MAX_FILE_BYTES:
        raise SizeLimitError(
            f"The tokenizer file {path} has more than {MAX_FILE_BYTES:,} bytes"
        )
    return file.read_bytes()


def split_at_safe_boundaries(text: str, chunk_size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_size`` characters, preserving its tokenisation."""
    start = 0
    while len(text) - start > chunk_size and (
        boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + chunk_size - 1)
    ):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]
