"""Simple-8b word-aligned integer encoding (Anh and Moffat, 2010), vectorised with NumPy.

The top 4 bits of each 64-bit word are a selector that determines how many values are packed into the 60-bit payload.
Selectors 0 and 1 encode runs of zeros and need no payload, which leaves room for an *escape word*: a word with selector
0 and a non-zero payload stores the top 4 bits of the preceding value, so any 64-bit value can be encoded. Words never
span block boundaries, so each block can be decoded independently.
"""

import numpy as np

# Values per word and bits per value, indexed by selector (0 to 15).
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_VALUES = 1024

_PAYLOAD_BITS = 60
_NO_SELECTOR = 16


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position in each block, the selector that packs the most values into a word starting there.

    Each block is followed by a sentinel position that fits no selector, so words cannot cross block boundaries.
    """
    n_blocks = -(-len(values) // BLOCK_VALUES)
    min_selectors = np.full(n_blocks * BLOCK_VALUES, _NO_SELECTOR, np.uint8)
    min_selectors[: len(values)] = sum(
        (values >= 1 << width).view(np.uint8) for width in WIDTHS[:-1]
    )
    window_max = np.pad(
        min_selectors.reshape(n_blocks, -1),
        ((0, 0), (0, 1)),
        constant_values=_NO_SELECTOR,
    ).ravel()
    selectors = np.full_like(window_max, _NO_SELECTOR)
    window_size = 1
    for selector in reversed(range(_NO_SELECTOR)):
        if step := COUNTS[selector] - window_size:
            window_max = np.maximum(window_max[:-step], window_max[step:])
            window_size += step
        selectors[: len(window_max)] -= window_max <= selector
    return selectors


def _plan_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index in ``values`` and the selector of each word, chosen greedily across all blocks at once."""
    selectors = _densest_selectors(values)
    counts = np.array(COUNTS)
    is_word_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_VALUES + 1)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + counts[selectors[cursors]]
        cursors = cursors[selectors[cursors] != _NO_SELECTOR]
    positions = np.flatnonzero(is_word_start)
    return positions - positions // (BLOCK_VALUES + 1), selectors[positions]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned ``values``, returning the words and each block's word offset followed by the total word count."""
    if not len(values):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    word_starts, selectors = _plan_words(values)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    payloads = values.astype(np.uint64)
    high_bits = payloads[word_starts] >> _PAYLOAD_BITS
    payloads &= (1 << _PAYLOAD_BITS) - 1
    for selector in range(2, _NO_SELECTOR):
        if len(indices := np.flatnonzero(selectors == selector)):
            packed = words[indices]
            starts = word_starts[indices]
            for slot in range(COUNTS[selector]):
                packed |= payloads[starts + slot] << slot * WIDTHS[selector]
            words[indices] = packed
    escaped = np.flatnonzero(high_bits)
    offsets = np.append(
        np.searchsorted(word_starts, np.arange(0, len(values), BLOCK_VALUES)),
        len(words),
    )
    return np.insert(words, escaped + 1, high_bits[escaped]), offsets + np.searchsorted(
        escaped, offsets
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of any number of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    is_escape = (selectors == 0) & (words != 0)
    counts = np.where(is_escape, 0, np.array(COUNTS)[selectors])
    word_starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for selector in range(2, _NO_SELECTOR):
        if len(indices := np.flatnonzero(selectors == selector)):
            packed = words[indices]
            starts = word_starts[indices]
            width = WIDTHS[selector]
            for slot in range(COUNTS[selector]):
                values[starts + slot] = (packed >> slot * width) & ((1 << width) - 1)
    values[word_starts[is_escape] - 1] |= words[is_escape] << _PAYLOAD_BITS
    return values


def decode_range(
    words: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the values at positions ``[start, stop)``, decoding only the blocks that contain them."""
    start_block = start // BLOCK_VALUES
    stop_block = -(-stop // BLOCK_VALUES)
    n_skipped = start_block * BLOCK_VALUES
    return decode(words[offsets[start_block] : offsets[stop_block]])[
        start - n_skipped : stop - n_skipped
    ]
