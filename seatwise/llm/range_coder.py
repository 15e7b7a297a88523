"""An adaptive context-mixing range coder for blocks of token ids.

Three models are mixed linearly: a prediction from the previous two ids (order 2), a prediction from
the previous id (order 1), and the frequencies of all ids so far (order 0). The mixing weights are
learned while coding, separately for each confidence level of the order-2 and order-1 predictions.

A block is split into *lanes*. They share one model, but each has its own range coder, so all lanes
advance together in vectorised steps. The model is reset for every block.
"""

import struct
import zlib

import numpy as np

from seatwise.llm.ragged import concat_ranges

MAX_ID = (1 << 19) - 1

# Block layout: CRC-32, this header, a zlib-compressed directory (the word count per lane and a
# bitmap of the ids that occur), then the encoded words. The header holds the magic bytes, the id
# count, the lane count, the directory size in bytes, and the CRC-32 of the uncompressed ids.
_HEADER = struct.Struct("<4sQIII")
_FORMAT = b"CMR1"
_MAX_LANES, _MIN_STEPS = 4096, 256

_WEIGHT_BITS = 10
_MAX_FREQUENCY_BITS = 20
_ORDER2_BITS = 16
_WORD = 1 << 32
# The number of lanes sampled to train the few mixing weights, and the credit per symbol (the
# fixed-point scale of the EM responsibilities).
_TEACHING_LANES, _CREDIT = 256, 256

# A *state* is 8 * order-2 confidence + 2 * order-1 confidence + whether both predict the same id.
# A *case* is 4 * state + 2 * whether order 2 was correct + whether order 1 was correct.
_CASES = np.arange(128, dtype=np.int32)
# The updated confidence per order and case; at -1 the observed id replaces the prediction.
_RULES = [
    np.where(_CASES & hit_bit, np.minimum(confidence + 1, 3), confidence - 1)
    for hit_bit, confidence in [(2, _CASES >> 5), (1, _CASES >> 3 & 3)]
]


class CorruptBlock(ValueError):
    """A block's content does not match its checksums."""


class _ContextModel:
    """An adaptive mixture of the order-0, order-1 and order-2 models.

    A symbol's interval size is its weighted frequency plus the weight of each order predicting it.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = min(n_symbols.bit_length() + 5, _MAX_FREQUENCY_BITS)
        self.bits = _WEIGHT_BITS + self._frequency_bits
        # Per context: 4 * the predicted symbol + its confidence.
        self._tables = np.zeros(1 << _ORDER2_BITS, np.int32), np.zeros(
            n_symbols, np.int32
        )
        self._contexts = np.zeros(n_lanes, np.intp), np.zeros(n_lanes, np.intp)
        self._counts = np.ones(n_symbols, np.int64)
        self._credit = np.full((3, len(_CASES) // 4), _CREDIT, np.int64)
        self._recent, self._steps = [], 0
        self._rebuild()

    def _rebuild(self) -> None:
        """Normalise counts into frequencies, and each order's credit into its mixing weight."""
        counts = self._counts
        total = 1 << self._frequency_bits
        self._frequencies = np.int32(1 + counts * (total - len(counts)) // counts.sum())
        self._cumulative = (
            np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        )
        self._symbol_at = None
        weights = 1 + self._credit * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(
            axis=0
        )
        self._weights = np.int32(weights * [[total], [total], [1]])

    def _learn(self) -> None:
        """Run one integer EM step, crediting each order with its share of the recent intervals."""
        symbols, cases, order0_sizes, sizes = map(np.concatenate, zip(*self._recent))
        self._counts += 4 * np.bincount(symbols, minlength=len(self._counts))
        states = cases >> 2
        order2_sizes = self._weights[0].take(states) * (cases >> 1 & 1)
        for credit, share in zip(
            self._credit,
            (order2_sizes, sizes - order0_sizes - order2_sizes, order0_sizes),
        ):
            responsibility = np.bincount(
                states, np.int64(share) * _CREDIT // sizes, len(credit)
            )
            credit[:] = (credit + 1) // 2 + np.int64(responsibility)
        self._recent = []
        self._rebuild()

    def predict(self) -> None:
        """Look up the predictions and mixing weights for each lane's current contexts."""
        entry2, entry1 = map(_take_clipped, self._tables, self._contexts)
        self._guesses = pred2, pred1 = entry2 >> 2, entry1 >> 2
        self._states = (entry2 & 3) << 3 | (entry1 & 3) << 1 | (pred2 == pred1)
        states = self._states.astype(np.intp)
        self._mixture = [_take_clipped(weights, states) for weights in self._weights]

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point.

        The order-2 and order-1 contributions are subtracted first, leaving an order-0 lookup.
        """
        if self._symbol_at is None:
            symbols = np.arange(len(self._frequencies), dtype=np.int32)
            self._symbol_at = symbols.repeat(self._frequencies)
        (pred2, pred1), (weight2, weight1, weight0) = self._guesses, self._mixture
        pred1_first = (pred1 - pred2) >> 31
        offset2 = (
            points
            - weight0 * _take_clipped(self._cumulative, pred2)
            - (weight1 & pred1_first)
        )
        offset1 = (
            points
            - weight0 * _take_clipped(self._cumulative, pred1)
            - (weight2 & ~pred1_first)
        )
        for offset, weight in (offset2, weight2), (offset1, weight1):
            points = points - np.minimum(offset & ~(offset >> 31), weight)
        return _take_clipped(
            self._symbol_at, points.view(np.uint32) // weight0.view(np.uint32)
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's interval, then update the model."""
        (pred2, pred1), (weight2, weight1, weight0) = self._guesses, self._mixture
        index = symbols.astype(np.intp)
        hit2 = np.int32(symbols == pred2)
        hit1 = np.int32(symbols == pred1)
        order0_size = weight0 * _take_clipped(self._frequencies, index)
        size = order0_size + weight2 * hit2 + weight1 * hit1
        # Shifting a difference by 31 gives a mask of ones exactly where it is negative.
        start = weight0 * _take_clipped(self._cumulative, index)
        start += (weight2 & (pred2 - symbols) >> 31) + (
            weight1 & (pred1 - symbols) >> 31
        )

        case = (self._states << 2 | hit2 << 1 | hit1).astype(np.intp)
        for table, context, pred, rule in zip(
            self._tables, self._contexts, self._guesses, _RULES
        ):
            confidence = _take_clipped(rule, case)
            replace_mask = confidence >> 31
            table[context] = (
                pred ^ (pred ^ symbols) & replace_mask
            ) << 2 | confidence - replace_mask
        self._contexts = (self._contexts[1] * 0x9E37 + index) & (
            1 << _ORDER2_BITS
        ) - 1, index
        self._recent.append(
            (index, *(array[:_TEACHING_LANES] for array in (case, order0_size, size)))
        )
        self._steps += 1
        if 3 * len(self._recent) >= self._steps:
            self._learn()
        return start.view(np.uint32), size.view(np.uint32)


def _take_clipped(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return table.take(places, mode="clip")


def _encode_lanes(grid: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each column of ``grid``, returning the word count per lane and the 32-bit words."""
    n_steps, n_lanes = grid.shape
    model = _ContextModel(n_symbols, n_lanes)
    words = np.zeros(n_lanes * (n_steps + 2), np.uint32)
    low, width = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, (1 << 64) - 1, np.uint64
    )
    lane_starts = np.arange(n_lanes) * (n_steps + 2)
    cursor = lane_starts.copy()

    def add_with_carry(amount: np.ndarray) -> None:
        np.add(low, amount, out=low)
        carry_positions = cursor.take(np.flatnonzero(low < amount)) - 1
        while len(carry_positions):
            words[carry_positions] = incremented = words.take(carry_positions) + 1
            carry_positions = carry_positions[incremented == 0] - 1

    def renormalise(lanes: np.ndarray) -> None:
        positions = cursor.take(lanes)
        pending = low.take(lanes)
        words[positions], cursor[lanes] = (pending >> 32).astype(
            np.uint32
        ), positions + 1
        low[lanes], width[lanes] = pending << 32, width.take(lanes) << 32

    for row in grid:
        model.predict()
        start, size = model.advance(row)
        width >>= model.bits
        add_with_carry(width * start)
        width *= size
        renormalise(np.flatnonzero(width < _WORD))
    # Every final range contains a value whose last word is zero, so that word is not stored.
    add_with_carry(np.uint64(_WORD - 1))
    renormalise(np.arange(n_lanes))
    return cursor - lane_starts, words[concat_ranges(lane_starts, cursor - lane_starts)]


def _decode_lanes(
    lengths: np.ndarray, words: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    model = _ContextModel(n_symbols, len(lengths))
    grid = np.empty((n_steps, len(lengths)), np.int32)
    lane_ends = np.cumsum(lengths, dtype=np.intp)
    words = np.insert(words, lane_ends, 0)
    cursor = lane_ends - lengths + np.arange(len(lengths)) + 2
    code = words[cursor - 2].astype(np.uint64) << 32 | words[cursor - 1]
    width = np.full(len(lengths), (1 << 64) - 1, np.uint64)
    for row in grid:
        model.predict()
        width >>= model.bits
        row[:] = model.symbols_at((code // width).astype(np.int32))
        start, size = model.advance(row)
        code -= width * start
        width *= size
        refill_lanes = np.flatnonzero(width < _WORD)
        positions = cursor.take(refill_lanes)
        code[refill_lanes], width[refill_lanes] = (
            code.take(refill_lanes) << 32 | words.take(positions),
            width.take(refill_lanes) << 32,
        )
        cursor[refill_lanes] = positions + 1
    return grid


def encode_block(ids: np.ndarray) -> bytes:
    """Compress one or more unsigned 32-bit ids, none above ``MAX_ID``."""
    if not len(ids) or ids.max() > MAX_ID:
        raise ValueError(f"a block takes at least one id, and none above {MAX_ID}")
    n_lanes = min(len(ids) // _MIN_STEPS + 1, _MAX_LANES)
    n_steps = -(-len(ids) // n_lanes)
    grid = np.pad(ids, (0, n_lanes * n_steps - len(ids)), "edge").reshape(
        n_lanes, n_steps
    )
    grid = grid.T.astype(np.intp, order="C")
    present = np.zeros(ids.max() + 1, bool)
    present[grid] = True
    id_to_symbol = np.cumsum(present, dtype=np.int32) - 1
    lengths, words = _encode_lanes(id_to_symbol.take(grid), int(id_to_symbol[-1]) + 1)

    directory = zlib.compress(b"".join([lengths.astype("<u4"), np.packbits(present)]))
    header = _HEADER.pack(_FORMAT, len(ids), n_lanes, len(directory), zlib.crc32(ids))
    body = b"".join([header, directory, words])
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raises :class:`CorruptBlock` if any byte has changed."""
    body = memoryview(block)[4:]
    if body[:4] != _FORMAT or zlib.crc32(body) != int.from_bytes(block[:4], "little"):
        raise CorruptBlock("the block is damaged, or not in this format")
    _, n_ids, n_lanes, directory_bytes, checksum = _HEADER.unpack_from(body)
    directory = zlib.decompress(body[_HEADER.size : _HEADER.size + directory_bytes])
    lengths = np.frombuffer(directory, "<u4", n_lanes)
    bitmap = np.frombuffer(directory, np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap[4 * n_lanes :])).astype(np.uint32)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + directory_bytes)
    grid = _decode_lanes(lengths, words, -(-n_ids // n_lanes), len(alphabet))
    ids = alphabet.take(grid.T.astype(np.intp, order="C")).ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids
