"""Pre-tokenize texts into pieces for byte-level BPE, and cache the token ids of each piece."""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from seatwise.llm.hashing import GOLDEN_RATIO_64, make_span_reader
from seatwise.llm.ragged import Ragged, concat_ranges
from seatwise.llm.tasks import CHUNK_BYTES

# The standard byte-level BPE split pattern, and the contraction suffixes it matches.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the ``tokenizers`` regex engine because Python's ``regex`` matches newer Unicode letters
    that the tokenizers do not recognise.
    """
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    # Only the first four Unicode planes contain letters and numbers.
    all_chars = (
        np.r_[:0xD800, 0xE000:0x40000].astype("<u4").tobytes().decode("utf-32-le")
    )
    for char_class, complement in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        members = normalizers.Replace(Regex(complement), "").normalize_str(all_chars)
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    table = _build_char_class_table()
    ascii_classes = table[:0x80].tobytes() + bytes([_OTHER] * 0x80)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = data[lead_offsets] & (0x7F >> widths)
    for offset in (1, 2, 3):
        extended = (
            code_points << 6 | data.take(lead_offsets + offset, mode="clip") & 0x3F
        )
        code_points = np.where(offset < widths, extended, code_points)
    char_classes.put(
        concat_ranges(lead_offsets, widths),
        table.take(code_points, mode="clip").repeat(widths),
        mode="clip",
    )
    return char_classes


def _mark_standard_boundaries(texts: Ragged) -> np.ndarray:
    """Mark ``STANDARD_PATTERN`` match starts and the end of the data, without running the regex."""
    data = texts.values
    char_classes = _classify_bytes(texts.values)
    text_starts = np.zeros(len(data) + 3, bool)
    text_starts[texts.offsets] = True
    starts = text_starts.copy()
    starts[1 : len(data)] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before a word is its own piece, but a space joins the word.
    is_whitespace = char_classes == _SPACE
    before_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~text_starts[1 : len(data)]
    is_prefix_space = before_word & (data[:-1] == ord(" "))
    starts[: len(is_prefix_space)] |= is_prefix_space
    starts[1 : len(data)] &= ~is_prefix_space
    standalone_offsets = np.flatnonzero(before_word & ~is_prefix_space)
    for _ in range(2):
        standalone_offsets -= data[standalone_offsets] & 0xC0 == 0x80
    starts[standalone_offsets] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[: len(data)])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            is_match = data.take(matches + offset, mode="clip") == letter
            matches = matches[is_match & ~text_starts[matches + offset]]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts[: len(data) + 1]


def split(texts: Ragged, pattern: str = STANDARD_PATTERN) -> tuple[Ragged, np.ndarray]:
    """Return all matches of ``pattern`` in ``texts``, and the offsets of each text's matches."""
    if pattern != STANDARD_PATTERN:
        matches = [
            list(regex.finditer(pattern, str(text, "utf-8", "replace")))
            for text in texts
        ]
        pieces = pa.array(
            [match[0] for row in matches for match in row], pa.large_string()
        )
        return Ragged.from_binary(pieces), np.cumsum([0, *map(len, matches)])
    offsets = np.flatnonzero(_mark_standard_boundaries(texts))
    return Ragged(texts.values, offsets), np.searchsorted(offsets, texts.offsets)


def encode_by_piece(
    texts: Ragged, encode: Callable[[Ragged], Ragged], pattern: str = STANDARD_PATTERN
) -> Ragged:
    """Split one or more texts into pieces, ``encode`` them, and return each text's token ids."""
    parts = []
    for chunk in texts.chunks(CHUNK_BYTES):
        pieces, text_offsets = split(chunk, pattern)
        ids = encode(pieces)
        parts.append(Ragged(ids.values, ids.offsets[text_offsets]))
    return Ragged.stack(parts)


class PieceCache:
    """A fixed-size cache of encoded pieces, with ``capacity`` entries of about 40 bytes each.

    A piece of up to 15 bytes is packed into a key of two 64-bit words, with its length in the last
    byte. The cache is two-way set-associative: the primary slot keeps its first entry, which
    favours frequent pieces, and the secondary slot is overwritten. Longer pieces are not cached.
    """

    def __init__(self, encode: Callable[[Ragged], Ragged], capacity: int = 1 << 21):
        """``encode`` maps distinct pieces to token ids. ``capacity`` must be a power of two."""
        self._encode = encode
        self._bits = capacity.bit_length() - 1
        # Each slot holds the two key words and the token id span, packed as 2**32 * start + count.
        self._slots = np.zeros((capacity, 3), np.uint64)
        self._ids = np.empty(4 * capacity, np.uint32)
        self._filled = 0

    def _choices(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each key's primary slot. The secondary slot is ``slot ^ 1``."""
        combined = low + high * GOLDEN_RATIO_64
        return ((combined ^ combined >> 32) * GOLDEN_RATIO_64 >> 64 - self._bits).view(
            np.int64
        )

    def _find(self, pieces: Ragged) -> np.ndarray:
        """Return the packed span of each piece's token ids, or 0 on a cache miss."""
        low, high = _build_cache_keys(pieces)
        slots = self._choices(low, high)
        entries = self._slots.take(slots, axis=0)
        spans = entries[:, 2].copy()
        misses = np.flatnonzero((entries[:, 0] != low) | (entries[:, 1] != high))
        entries = self._slots.take(slots[misses] ^ 1, axis=0)
        spans[misses] = entries[:, 2] * (
            (entries[:, 0] == low[misses]) & (entries[:, 1] == high[misses])
        )
        return spans.view(np.int64)

    def _learn(self, pieces: Ragged) -> np.ndarray:
        """Encode and cache distinct pieces, and return the packed spans of their token ids."""
        ids, start = self._encode(pieces), self._filled
        self._filled += len(ids.values)
        self._ids[start : self._filled] = ids.values
        spans = (start + ids.offsets[:-1]) << 32 | ids.lengths
        entries = np.column_stack([*_build_cache_keys(pieces), spans.view(np.uint64)])[
            pieces.lengths < 16
        ]
        slots = self._choices(entries[:, 0], entries[:, 1])
        self._slots[slots ^ (self._slots[slots, 2] != 0)] = entries
        return spans

    def encode(self, pieces: Ragged) -> Ragged:
        """Return the token ids of each piece. Assumes at most one token per byte."""
        if self._filled + len(pieces.values) > len(self._ids):
            self._slots[:], self._filled = 0, 0
            self._ids = np.empty(
                4 * len(self._slots) + 2 * len(pieces.values), np.uint32
            )
        spans = self._find(pieces)
        misses = np.flatnonzero(spans == 0)
        if len(misses):
            dict_array = pc.dictionary_encode(pieces.take(misses).to_binary())
            spans[misses] = self._learn(Ragged.from_binary(dict_array.dictionary))[
                dict_array.indices
            ]
        counts = spans & 0xFFFFFFFF
        return Ragged.from_lengths(
            self._ids.take(concat_ranges(spans >> 32, counts)), counts
        )


def _build_cache_keys(pieces: Ragged) -> tuple[np.ndarray, np.ndarray]:
    read = make_span_reader(pieces.values)
    starts = pieces.offsets[:-1]
    lengths = pieces.lengths
    high = np.minimum(lengths, 16).view(np.uint64) << 56
    long_rows = np.flatnonzero(lengths > 8)
    high[long_rows] |= read(
        starts[long_rows] + 8, np.minimum(lengths[long_rows] - 8, 7)
    )
    return read(starts, lengths), high
