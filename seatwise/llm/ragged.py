"""Variable-length rows in one flat NumPy array, for vectorised processing of document batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """A ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype) -> "Ragged":
        """Copy nested Python sequences into a ragged array."""
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> "Ragged":
        """Read an Arrow string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls.from_lengths(np.empty(0, dtype), [])
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Read an Arrow column of numeric lists, which must not contain nulls."""
        lengths = pc.list_value_length(column).to_numpy()
        return cls.from_lengths(pc.list_flatten(column).to_numpy(), lengths)

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays, in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls.from_lengths(
            np.concatenate([part.values for part in parts]), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        return Ragged.from_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def sums(self, dtype=np.int64) -> np.ndarray:
        """Return the sum of each row."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def chunks(self, size: int) -> Iterator["Ragged"]:
        """Yield consecutive chunks of about ``size`` values each, without splitting rows."""
        for start, stop in pairwise(run_offsets(self.offsets[:-1] // size)):
            offsets = self.offsets[start : stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
