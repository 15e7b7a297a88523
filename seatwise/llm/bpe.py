"""Byte-level BPE encoding and decoding using a ``.tiktoken`` rank file.

Lookup has two tiers. A pre-token that exactly matches a vocabulary entry is found through a minimal
perfect hash. Any other is merged from its bytes with a heap, in O(n log n) at any length.
Each worker caches its merge results, so a recurring word is merged once.
"""

import base64
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.hashing import hash_spans
from seatwise.llm.perfect_hash import PerfectHash
from seatwise.llm.pretokens import STANDARD_PATTERN, PieceCache, encode_by_piece
from seatwise.llm.ragged import Ragged
from seatwise.llm.tasks import CHUNK_BYTES, map_texts, ship_library
from seatwise.llm.vocabulary import TokenizerFile


def _hash_pieces(pieces: Ragged) -> np.ndarray:
    return hash_spans(pieces.values, pieces.offsets[:-1], pieces.lengths)


class Vocabulary:
    """A BPE vocabulary parsed from a rank file with one Base64 token and its rank per line."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        tokens = pa.array(list(self._ranks), pa.binary())
        ranks = np.fromiter(self._ranks.values(), np.uint32)

        keys = _hash_pieces(Ragged.from_binary(tokens))
        self._hash = PerfectHash(keys)
        slot_order = np.argsort(self._hash.slots(keys))
        self._token_in_slot = tokens.take(slot_order)
        self._rank_in_slot = ranks[slot_order]
        self._token_of_rank = tokens.take(
            pc.index_in(np.arange(ranks.max() + 1), pa.array(ranks))
        )
        self._merged = PieceCache(self._merge_all, capacity=1 << 20)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair can be merged."""
        get_rank, size = self._ranks.get, len(piece)
        # Parts form a linked list indexed by start offset. ``end`` is 0 once a part has been
        # merged into its predecessor.
        end = list(range(1, size + 2))
        previous = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or end[middle] != stop:
                continue
            end[start], end[middle], previous[stop] = stop, 0, start
            if start and (rank := get_rank(piece[previous[start] : stop])) is not None:
                heappush(heap, (rank, previous[start], stop))
            if stop < size and (rank := get_rank(piece[start : end[stop]])) is not None:
                heappush(heap, (rank, start, end[stop]))
        return [
            get_rank(piece[start:stop])
            for start, stop in enumerate(end)
            if 0 < stop <= size
        ]

    def _merge_all(self, pieces: Ragged) -> Ragged:
        return Ragged.from_rows(
            [self._merge(piece.tobytes()) for piece in pieces], np.uint32
        )

    def _encode_pieces(self, pieces: Ragged) -> Ragged:
        slots = self._hash.slots(_hash_pieces(pieces))
        piece_bytes = pieces.to_binary()
        is_miss = pc.not_equal(self._token_in_slot.take(slots), piece_bytes)
        lookup_ids = Ragged(self._rank_in_slot.take(slots), np.arange(len(slots) + 1))
        merged_ids = self._merged.encode(
            Ragged.from_binary(piece_bytes.filter(is_miss))
        )
        ids = pc.replace_with_mask(
            lookup_ids.to_binary(), is_miss, merged_ids.to_binary()
        )
        return Ragged.from_binary(ids, np.uint32)

    def encode(self, texts: Ragged, pattern: str = STANDARD_PATTERN) -> Ragged:
        """Encode one or more texts into token ids, one row per text."""
        return encode_by_piece(texts, self._encode_pieces, pattern)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids into bytes."""
        if ids.values.max(initial=0) < len(self._token_of_rank):
            tokens = self._token_of_rank.take(ids.values)
            if not tokens.null_count:
                token_bytes = Ragged.from_binary(tokens)
                return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        raise ValueError("an id is not in the vocabulary")


class BytePairCodec:
    """Encodes and decodes columns. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = STANDARD_PATTERN
    ):
        """Use the rank file at ``ranks_path``. Each match of ``pattern`` is encoded separately."""
        ship_library(spark)
        self._file = TokenizerFile(spark, ranks_path)
        self._pattern = pattern

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        with_decoded: bool = False,
    ) -> DataFrame:
        """Encode each row's text, returning the ``keep`` columns, ``n_tokens`` and ``ids``.

        ``with_decoded`` adds a ``decoded`` column, computed in the same task, for round-trip
        checks. A null text is treated as empty and has no ids, and special tokens are encoded as
        ordinary text. Rows are independent, so null or duplicate document ids have no effect.
        """

        def encode_batch(texts: Ragged) -> list:
            vocabulary = self._file.load(Vocabulary)
            ids = vocabulary.encode(texts, self._pattern)
            decoded = [vocabulary.decode(ids).to_binary()] if with_decoded else []
            return [ids.lengths, ids.to_binary(), *decoded]

        schema = "n_tokens bigint, ids binary" + (
            ", decoded binary" if with_decoded else ""
        )
        return map_texts(docs, encode_batch, schema, keep)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids into bytes (empty for null). An out-of-vocabulary id fails the job."""

        @F.arrow_udf("binary")
        def decoded(column: pa.Array) -> pa.Array:
            chunks = Ragged.from_binary(column, np.uint32).chunks(CHUNK_BYTES)
            return Ragged.stack(
                list(map(self._file.load(Vocabulary).decode, chunks))
            ).to_binary()

        return decoded(ids)
