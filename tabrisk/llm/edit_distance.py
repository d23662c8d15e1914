"""Exact Levenshtein similarity threshold check that resolves most pairs with cheap lower and upper bounds."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabrisk.llm.corpus import count_set_bits, lengths_to_offsets

_ANCHOR_LENGTH = 12
_ANCHOR_SEARCH_WINDOW = 4096

# Anchor length (one 64-bit word) and search radius around the expected position for vectorized alignment.
_BULK_ANCHOR, _BULK_REACH = 8, 24

# Maximum text length for the bigram filter. Longer texts allow so many edits that it prunes nothing.
_BIGRAM_CHARS = 96

# Vectorized checks cover up to _BULK_CHARS characters, or up to _MOST_BULK_CHARS if a batch has at least _BULK_PAIRS
# pairs to amortize the per-step overhead.
_BULK_CHARS = 64
_MOST_BULK_CHARS = 4096
_BULK_PAIRS = 16

# Batches are sized so that each step fills about this many cells across their distance matrices.
_CELLS_PER_BATCH = 1 << 19

# The lowest five bits distinguish the letters of most alphabets, which is enough to rule out unrelated texts.
_LETTER_BITS = 5

# Maximum character n-gram length and segment length for the n-gram filter.
_PHRASE_CHARS, _SEGMENT_CHARS = 5, 120

# Building an n-gram table for a block of 64 texts only pays off if their pairs total at least this many characters.
_NGRAM_WORK_THRESHOLD = 1 << 19

# Maximum number of texts checked against one n-gram table at a time.
_NGRAM_BATCH_TEXTS = 512


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance between two texts with the bit-parallel algorithm of Myers (1999)."""
    bitmaps = defaultdict(lambda: bytearray(len(left) // 8 + 1))
    for pos, char in enumerate(left):
        bitmaps[char][pos >> 3] |= 1 << (pos & 7)
    char_masks = {
        char: int.from_bytes(bitmap, "little") for char, bitmap in bitmaps.items()
    }
    full_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        match_or_neg = char_masks.get(char, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _find_unmatched_segments(left: str, right: str) -> list[tuple[str, str]]:
    """Greedily align the texts on common substrings (anchors) and return the unmatched segment pairs in order."""
    gaps, left_end, right_end = [], 0, 0
    for start in range(0, len(left) - _ANCHOR_LENGTH + 1, _ANCHOR_LENGTH):
        expected_pos = right_end + start - left_end
        radius = min(start - left_end + _ANCHOR_LENGTH, _ANCHOR_SEARCH_WINDOW)
        match_pos = right.find(
            left[start : start + _ANCHOR_LENGTH],
            max(right_end, expected_pos - radius),
            expected_pos + radius + _ANCHOR_LENGTH,
        )
        if match_pos >= 0:
            if start > left_end or match_pos > right_end:
                gaps.append((left[left_end:start], right[right_end:match_pos]))
            left_end = start + _ANCHOR_LENGTH
            right_end = match_pos + _ANCHOR_LENGTH
    return [*gaps, (left[left_end:], right[right_end:])]


def is_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether ``1 - edit_distance / max(len(left), len(right))`` is at least ``min_similarity``."""
    max_edits = math.floor((1 - min_similarity) * max(len(left), len(right)) + 1e-9)
    if abs(len(left) - len(right)) > max_edits:
        return False
    if (
        sum(max(map(len, gap)) for gap in _find_unmatched_segments(left, right))
        <= max_edits
    ):
        return True
    # Trimming equal-length suffixes never increases the distance, so check prefixes first to reject unrelated texts early.
    suffix_length = max(min(len(left), len(right)) - 3 * max_edits // 2, 0)
    return all(
        edit_distance(left[: len(left) - trim], right[: len(right) - trim]) <= max_edits
        for trim in (suffix_length, 0)
    )


def _low_bytes(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """Encode each text as the low bytes of its characters, and flag the texts for which this is lossless (Latin-1)."""
    encoded = [text.encode("latin-1", "ignore") for text in texts]
    is_lossless = np.array(
        [
            len(text_bytes) == len(text)
            for text_bytes, text in zip(encoded, texts, strict=True)
        ],
        bool,
    )
    for row in np.flatnonzero(~is_lossless).tolist():
        encoded[row] = texts[row].encode("utf-32-le")[::4]
    return encoded, is_lossless


def _bigram_bitsets(texts: list[bytes], sizes: np.ndarray) -> list[np.ndarray]:
    """Hash each text's bigrams into a 128-bit bitset, returned as its low and high 64-bit halves."""
    codes = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum(sizes) - sizes
    prev_codes = np.roll(codes, 1).astype(np.uint32)
    prev_codes[starts] = 256
    bit_positions = ((prev_codes << 8 | codes) * np.uint32(0x9E3779B1) >> 25).astype(
        np.uint8
    )
    bits = np.uint64(1) << (bit_positions & 63)
    return [
        np.bitwise_or.reduceat(bits * (bit_positions >> 6 == half), starts)
        for half in (0, 1)
    ]


def _char_ngram_hashes(codes: np.ndarray) -> np.ndarray:
    """Return 16-bit hashes of the n-grams ending at each position along axis 0, for n from 2 to ``_PHRASE_CHARS``."""
    hashes = np.empty((_PHRASE_CHARS, *codes.shape), np.uint16)
    hashes[:] = codes
    for length in range(1, _PHRASE_CHARS):
        hashes[length, 1:] += hashes[length - 1, :-1] * np.uint16(0x9E6D)
    return hashes[1:]


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into 64-bit words."""
    packed = np.packbits(flags, axis=1)
    return np.hstack(
        [packed, np.zeros((len(packed), -packed.shape[1] % 8), np.uint8)]
    ).view(np.uint64)


def _parts(
    pairs: np.ndarray,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    length_diffs: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the indices in ``pairs`` in batches of similar length, skipping long pairs that are too few to vectorize.

    Given enough pairs, batches are also grouped by ``length_diffs``, so their alignments drift to the same side of the
    diagonal.
    """
    pairs = pairs[np.argsort(-lengths[pairs].astype(np.int16), kind="stable")]
    while len(pairs):
        batch_size = 64 * (_CELLS_PER_BATCH // 64 // (max_edits[pairs[0]] + 1) + 1)
        max_length = lengths[pairs[0]]
        num_batches = max(
            np.count_nonzero(5 * lengths[pairs[: 8 * batch_size]] >= 4 * max_length)
            // batch_size,
            1,
        )
        bucket = pairs[: num_batches * batch_size]
        bucket = bucket[2 * lengths[bucket] >= max_length]
        if max_length <= _BULK_CHARS or len(bucket) >= _BULK_PAIRS:
            yield from np.split(
                bucket[
                    np.argsort(length_diffs[bucket].astype(np.int16), kind="stable")
                ],
                num_batches,
            )
            pairs = pairs[len(bucket) :]
        else:
            pairs = pairs[1:]


class SimilarityBounds:
    """Vectorized filters that prune dissimilar pairs of non-empty ``texts`` with no false negatives.

    Characters are compared on at most their lowest byte. This never increases a distance, and comparing the full byte
    is exact for Latin-1 text.
    """

    def __init__(self, texts: list[str], min_similarity: float):
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.budgets = np.floor((1 - min_similarity) * self.sizes + 1e-9).astype(
            np.int64
        )
        self.starts = _MOST_BULK_CHARS + np.cumsum(self.sizes) - self.sizes
        padding = bytes(_MOST_BULK_CHARS)
        encoded, self.is_latin = _low_bytes(texts)
        self.codes = np.frombuffer(b"".join([padding, *encoded, padding]), np.uint8)
        self.bigrams, short_ids = np.zeros((2, len(texts)), np.uint64), np.flatnonzero(
            self.sizes <= _BIGRAM_CHARS
        )
        self.bigrams[:, short_ids] = _bigram_bitsets(
            [encoded[row] for row in short_ids.tolist()], self.sizes[short_ids]
        )

    def share_bigrams(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return whether each pair of text indices shares enough bigrams, given that an edit removes at most two."""
        missing_low, missing_high = (
            np.bitwise_count(bits[longer] & ~bits[shorter]) for bits in self.bigrams
        )
        return missing_low + missing_high <= 2 * self.budgets[longer]

    def share_phrases(
        self, text_ids: np.ndarray, shorter: np.ndarray, longer: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of positions in ``text_ids`` may be similar, at one edit per disjoint missing n-gram.

        This is the lower bound of Ehrenfeucht and Haussler (1988). Each text is compared with a block of 64 adjacent
        positions at once, so only blocks with many pairs are checked. All other pairs pass.
        """
        sizes = self.sizes[text_ids[longer]]
        passed = np.ones(len(longer), bool)
        is_short = sizes <= _MOST_BULK_CHARS
        pairs = np.flatnonzero(
            is_short
            & (np.bincount(shorter >> 6, sizes * is_short) >= _NGRAM_WORK_THRESHOLD)[
                shorter >> 6
            ]
        )
        pairs = pairs[np.argsort(shorter[pairs] >> 6, kind="stable")]
        for block in filter(
            len, np.split(pairs, np.flatnonzero(np.diff(shorter[pairs] >> 6)) + 1)
        ):
            lanes, (unique_longer, inverse) = shorter[block] & 63, np.unique(
                longer[block], return_inverse=True
            )
            active_lanes = np.flatnonzero(np.bincount(lanes))
            missing_ngrams = self._lacking(
                text_ids[shorter[block[0]] & ~63 | active_lanes], active_lanes
            )
            batches = np.array_split(
                text_ids[unique_longer],
                math.ceil(len(unique_longer) / _NGRAM_BATCH_TEXTS),
            )
            min_edits = np.concatenate(
                [self._least_edits(batch, missing_ngrams) for batch in batches]
            )
            passed[block] = (
                min_edits[inverse, lanes] <= self.budgets[text_ids[longer[block]]]
            )
        return passed

    def _lacking(self, text_ids: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        """Build a 64-bit mask per n-gram hash, in which a text's lane bit is set if it has no n-gram with that hash."""
        codes = [
            self.codes[start:][:size]
            for start, size in zip(
                self.starts[text_ids], self.sizes[text_ids], strict=True
            )
        ]
        hashes = _char_ngram_hashes(np.concatenate(codes))
        offsets = lengths_to_offsets(self.sizes[text_ids])
        missing_ngrams = np.full(1 << 16, ~np.uint64(0))
        for lane, start, end in zip(lanes.tolist(), offsets, offsets[1:], strict=False):
            missing_ngrams[hashes[:, start:end].astype(np.intp).ravel()] &= ~np.uint64(
                1 << lane
            )
        return missing_ngrams

    def _least_edits(
        self, text_ids: np.ndarray, missing_ngrams: np.ndarray
    ) -> np.ndarray:
        """Return an edit distance lower bound per text and lane: the number of disjoint n-grams missing from that lane."""
        segment_counts = -(-self.sizes[text_ids] // _SEGMENT_CHARS)
        first_segments = lengths_to_offsets(segment_counts)[:-1]
        segment_text_ids = np.repeat(text_ids, segment_counts)
        segment_offsets = _SEGMENT_CHARS * (
            np.arange(len(segment_text_ids)) - np.repeat(first_segments, segment_counts)
        )
        codes = sliding_window_view(self.codes, _SEGMENT_CHARS)[
            self.starts[segment_text_ids] + segment_offsets
        ].T.copy()
        hashes = _char_ngram_hashes(codes)
        phrase_continues = np.full(codes.shape, ~np.uint64(0))
        # Greedy parse: end the current phrase as soon as it contains a missing n-gram, and start the next one after it.
        for pos in range(1, _SEGMENT_CHARS):
            missing = missing_ngrams.take(hashes[:, pos])
            phrase_ends = np.zeros(len(segment_text_ids), np.uint64)
            for lookback in range(min(pos, len(missing)), 0, -1):
                phrase_ends |= missing[lookback - 1]
                phrase_ends &= phrase_continues[pos - lookback]
            phrase_continues[pos] ^= phrase_ends
        in_bounds = (
            np.arange(_SEGMENT_CHARS)[:, None]
            < self.sizes[segment_text_ids] - segment_offsets
        )
        return np.add.reduceat(
            count_set_bits(~phrase_continues * in_bounds),
            first_segments,
            dtype=np.int16,
        )

    def may_be_similar(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return whether each pair may be similar. More expensive but much tighter than :meth:`share_bigrams`."""
        return self.verdicts(shorter, longer)[0]

    def verdicts(
        self, shorter: np.ndarray, longer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over the pairs of text indices: possibly similar and definitely similar."""
        max_edits = self.budgets[longer]
        sizes = self.sizes[longer]
        starts = self.starts[np.stack([shorter, longer])]
        length_diffs = sizes - self.sizes[shorter]
        passed = length_diffs <= max_edits
        confirmed = np.zeros(len(sizes), bool)
        is_latin = self.is_latin[shorter] & self.is_latin[longer]
        # As in is_similar, reject unrelated texts early on their prefixes, or on their suffixes if the prefixes match.
        affix_lengths = np.minimum((6 * max_edits + length_diffs) // 4 + 4, sizes)

        def check_substrings(
            offsets: np.ndarray, lengths: np.ndarray, num_bits: int
        ) -> None:
            undecided = np.flatnonzero(
                passed & ~confirmed & (lengths <= _MOST_BULK_CHARS)
            )
            for batch in _parts(undecided, lengths, max_edits, length_diffs):
                passed[batch] = self._fit(
                    offsets[:, batch],
                    lengths[batch],
                    length_diffs[batch],
                    max_edits[batch],
                    num_bits,
                )
                confirmed[batch] = passed[batch] & is_latin[batch] & (num_bits == 8)

        check_substrings(starts, affix_lengths, _LETTER_BITS)
        check_substrings(starts + sizes - affix_lengths, affix_lengths, _LETTER_BITS)
        candidates = np.flatnonzero(
            passed & is_latin & (sizes > _BULK_CHARS) & (sizes <= _MOST_BULK_CHARS)
        )
        confirmed[candidates] = (
            self._most_edits(shorter[candidates], longer[candidates])
            <= max_edits[candidates]
        )
        check_substrings(starts, sizes, 8)
        return passed, confirmed

    def _most_edits(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return an edit distance upper bound per pair: the cost of replacing the gaps between greedily matched anchors."""
        order = np.argsort(-self.sizes[shorter])
        starts, sizes = (
            values[np.stack([shorter[order], longer[order]])]
            for values in (self.starts, self.sizes)
        )
        anchors = np.ndarray(
            len(self.codes) - _BULK_ANCHOR, np.uint64, self.codes, strides=(1,)
        )
        windows = sliding_window_view(anchors, 2 * _BULK_REACH + 1)
        ends = np.zeros_like(sizes)
        edits = np.zeros(len(order), np.int64)
        for pos in range(0, sizes[0].max(initial=0) - _BULK_ANCHOR + 1, _BULK_ANCHOR):
            num_active = np.count_nonzero(sizes[0] >= pos + _BULK_ANCHOR)
            (left_end, right_end), max_pos = (
                ends[:, :num_active],
                sizes[1, :num_active] - _BULK_ANCHOR,
            )
            targets = anchors[starts[0, :num_active] + pos]
            match_pos = np.minimum(right_end + pos - left_end, max_pos)
            misaligned = np.flatnonzero(
                anchors[starts[1, :num_active] + match_pos] != targets
            )
            search_windows = windows[
                starts[1, misaligned] + match_pos[misaligned] - _BULK_REACH
            ]
            match_pos[misaligned] += (
                search_windows == targets[misaligned, None]
            ).argmax(axis=1) - _BULK_REACH
            is_equal = anchors[starts[1, :num_active] + match_pos] == targets
            matched = np.flatnonzero(
                is_equal & (right_end <= match_pos) & (match_pos <= max_pos)
            )
            edits[matched] += np.maximum(pos - left_end, match_pos - right_end)[matched]
            left_end[matched], right_end[matched] = (
                pos + _BULK_ANCHOR,
                match_pos[matched] + _BULK_ANCHOR,
            )
        return (edits + (sizes - ends).max(axis=0))[np.argsort(order)]

    def _planes(
        self, starts: np.ndarray, length: int, num_bits: int
    ) -> list[np.ndarray]:
        """Return the lowest ``num_bits`` bit planes of the substrings at ``starts``, with one packed row per position."""
        codes = np.ascontiguousarray(sliding_window_view(self.codes, length)[starts].T)
        return [_pack_bits(codes & 1 << bit) for bit in range(num_bits)]

    def _fit(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        length_diffs: np.ndarray,
        max_edits: np.ndarray,
        num_bits: int,
    ) -> np.ndarray:
        """Return whether substring pairs of ``lengths - length_diffs`` and ``lengths`` chars are within ``max_edits``.

        Uses bit-sliced, banded dynamic programming, with one bit of a word per pair. Each step fills one anti-diagonal
        of all distance matrices, limited to the band that an alignment within ``max_edits`` can reach, and stores only
        the deltas between adjacent cells. The shorter substring is left-padded with ``length_diffs`` rows, over which
        the distance decreases to zero. The padding does not lower the cost of any alignment, and makes every matrix end
        on its main diagonal.
        """
        max_length = int(lengths.max())
        slack = (max_edits - length_diffs) // 2
        upper_band = int(slack.max())
        lower_band = int((slack + length_diffs).max())
        positions = np.arange(max_length, dtype=np.int16)[:, None]
        left = self._planes(starts[0] - length_diffs, max_length, num_bits)
        right = [
            plane[::-1].copy()
            for plane in self._planes(starts[1], max_length, num_bits)
        ]
        padding_mask = _pack_bits(positions < length_diffs.astype(np.int16))
        diagonal = np.empty_like(padding_mask)
        zeros = np.zeros_like(padding_mask)
        # Double buffering: each step reads one copy of the deltas and writes the other.
        prev, curr = (
            [padding_mask.copy(), ~padding_mask, zeros.copy(), ~zeros] for _ in range(2)
        )
        for step in range(2 * max_length - 1):
            column_offset = max_length - 1 - step
            first = max(0, -column_offset, (step - upper_band + 1) // 2)
            stop = min(step, max_length - 1, (step + lower_band) // 2) + 1
            rows = slice(first, stop)
            columns = slice(first + column_offset, stop + column_offset)
            vert_nonpos = prev[0][rows]
            vert_nonneg = prev[1][rows]
            horiz_nonpos = prev[2][columns]
            horiz_nonneg = prev[3][columns]
            vert_out = curr[0][rows]
            horiz_out = curr[2][columns]
            diag_delta = left[0][rows] ^ right[0][columns]
            for bit in range(1, num_bits):
                diag_delta |= np.bitwise_xor(
                    left[bit][rows], right[bit][columns], vert_out
                )
            diag_delta &= vert_nonneg
            diag_delta &= horiz_nonneg
            if step % 2 == 0:
                diagonal[step // 2] = diag_delta[step // 2 - first]
            np.bitwise_xor(
                np.bitwise_and(diag_delta, horiz_nonpos, vert_out),
                horiz_nonneg,
                vert_out,
            )
            np.bitwise_or(diag_delta, horiz_nonpos, curr[1][rows])
            np.bitwise_or(diag_delta, vert_nonpos, curr[3][columns])
            np.bitwise_xor(
                np.bitwise_and(diag_delta, vert_nonpos, diag_delta),
                vert_nonneg,
                horiz_out,
            )
            prev, curr = curr, prev
        diagonal &= _pack_bits(positions < lengths.astype(np.int16))
        edits = np.unpackbits(diagonal.view(np.uint8), axis=1, count=len(lengths)).sum(
            axis=0, dtype=np.int16
        )
        return length_diffs + edits <= max_edits
