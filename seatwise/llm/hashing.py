"""Vectorised 64-bit hashing of words and word shingles."""

from collections.abc import Callable

import numpy as np

from seatwise.llm.ragged import Ragged, concat_ranges

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def make_span_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a ``(starts, lengths)`` function that reads up to 8 bytes of each span as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return lambda starts, lengths: uint64_view[starts] & _BYTE_MASKS.take(
        np.minimum(lengths, 8)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of ``data`` in full, reading eight bytes at a time."""
    read = make_span_reader(data)

    def hash_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            read(offsets, remaining) + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra)
    offset = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    extra_hashes = hash_block(starts[span] + offset, lengths[span] - offset)
    hashes[long_spans] += Ragged.from_lengths(extra_hashes, n_extra).sums(np.uint64)
    return mix64(hashes)


def hash_byte_runs(
    texts: Ragged, mask: np.ndarray, max_length: int | None = None
) -> Ragged:
    """Hash each run of bytes selected by ``mask`` in each text, with A-Z lower-cased.

    If ``max_length`` is set, runs that share their first ``max_length`` bytes get the same hash.
    """
    in_run = np.zeros(len(mask) + 1, bool)
    in_run[1:-1] = mask[1:] & mask[:-1]
    in_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~in_run[:-1])
    ends = np.flatnonzero(mask & ~in_run[1:])
    lowered = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    hashes = hash_spans(lowered, starts, (ends - starts + 1).clip(1, max_length))
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def shingles(texts: Ragged, width: int) -> Ragged:
    """Hash every ``width``-word shingle of each text. A text with fewer words is one shingle.

    Words are split on ASCII whitespace, with A-Z lower-cased.
    """
    words = hash_byte_runs(texts, ~is_space(texts.values))
    # Zero-pad each text so that a short text still fills one shingle.
    starts = words.offsets[:-1] + width * np.arange(len(words))
    n_positions = len(words.values) + width * len(words)
    padded = np.zeros(n_positions + width, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    window_hashes = padded[:n_positions].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[shift : shift + n_positions]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Ragged.from_lengths(
        mix64(window_hashes[concat_ranges(starts, counts)]), counts
    )
