"""Exact k-nearest-neighbour search by cosine similarity, as a block matrix join on int8 vectors.

Queries and candidates are both partitioned into blocks, and each block pair is handled by one task.
Dot products of the quantised vectors estimate each cosine within a known error bound. Only pairs
that could be in a query's top k are rescored in double precision, so there are no false negatives.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from seatwise.llm.ragged import concat_ranges, run_offsets
from seatwise.llm.tasks import map_batches, ship_library

# Number of cosines per matrix product tile, and number of pairs rescored per batch.
_TILE_CELLS, _RECOMPUTED_PAIRS = 1 << 21, 1 << 12
# Conservative bound on the float32 rounding error of an estimate.
_ROUNDING_TOLERANCE = 1e-5

# Stored as (-score, vec_id) so that the nearest sorts first, with ties broken by id.
Neighbour = tuple[float, int]


class _QuantisedVectors:
    """A block of vectors, stored in full precision and as int8-quantised unit vectors."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids = ids
        # Scaling by a power of two preserves cosines and keeps the squares within float range.
        self.exact = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.exact * self.exact).sum(axis=1))
        unit_vectors = self.exact / self.norms[:, None]
        self.steps = np.float32(np.abs(unit_vectors).max(axis=1) / 127)
        self.codes = np.rint(unit_vectors / self.steps[:, None]).astype(np.int8)
        residuals = unit_vectors - self.codes * np.float64(self.steps[:, None])
        self.errors = np.float32(
            np.linalg.norm(residuals, axis=1) + _ROUNDING_TOLERANCE
        )


def _block_to_numpy(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(block["embedding"]).to_numpy()
    return block["vec_id"].to_numpy(), np.float64(values).reshape(len(block), -1)


def _prune_duplicate_vectors(block: pa.Table, k: int) -> _QuantisedVectors:
    """Keep the ``k + 1`` smallest ids per distinct vector: k for ties, one for a self-match."""
    ids, matrix = _block_to_numpy(block)
    group_ids = np.unique(
        matrix.view(f"V{matrix.strides[0]}").ravel(), return_inverse=True
    )[1]
    rows = np.unique(np.column_stack([group_ids, ids]), axis=0, return_index=True)[1]
    offsets = run_offsets(group_ids[rows])
    rows = rows[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k + 1))]
    return _QuantisedVectors(ids[rows], matrix[rows])


def _iter_candidate_pairs(
    queries: _QuantisedVectors, candidates: _QuantisedVectors, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of index pairs whose upper bound reaches the query's k-th best lower bound."""
    # The integer products are exact in these types, which unlike integers have fast matrix kernels.
    dtype = np.float32 if candidates.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    codes = candidates.codes.T.astype(dtype)
    tile_rows = max(_TILE_CELLS // len(candidates.ids), 1)
    cutoff_rank = min(
        k + len(candidates.ids) - len(np.unique(candidates.ids)), len(candidates.ids)
    )
    for tile_start in range(0, len(queries.ids), tile_rows):
        tile = slice(tile_start, tile_start + tile_rows)
        products = queries.codes[tile].astype(dtype) @ codes
        estimates = products * queries.steps[tile, None] * candidates.steps
        query_errors = queries.errors[tile, None]
        error_bounds = query_errors + (1 + query_errors) * candidates.errors
        not_self = queries.ids[tile, None] != candidates.ids
        lower_bounds = np.where(not_self, estimates - error_bounds, -np.inf)
        cutoff = np.partition(lower_bounds, -cutoff_rank, axis=1)[:, -cutoff_rank, None]
        rows, columns = np.nonzero(not_self & (estimates + error_bounds >= cutoff))
        for batch_start in range(0, len(rows), _RECOMPUTED_PAIRS):
            batch = slice(batch_start, batch_start + _RECOMPUTED_PAIRS)
            yield tile_start + rows[batch], columns[batch]


def _merge_top_k(
    sorted_lists: Iterable[Iterable[Neighbour]], k: int
) -> list[Neighbour]:
    """Heap-merge sorted neighbour lists and return the top ``k``, deduplicated by id."""
    best_by_id = {}
    for neighbour in heapq.merge(*sorted_lists):
        best_by_id.setdefault(neighbour[1], neighbour)
        if len(best_by_id) == k:
            break
    return list(best_by_id.values())


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    top_k: dict[int, list[Neighbour]] = {}
    if len(query_block) and len(candidate_block):
        queries = _QuantisedVectors(*_block_to_numpy(query_block))
        candidates = _prune_duplicate_vectors(candidate_block, k)
        for rows, columns in _iter_candidate_pairs(queries, candidates, k):
            products = (queries.exact[rows] * candidates.exact[columns]).sum(axis=1)
            scores = products / (queries.norms[rows] * candidates.norms[columns])
            match_columns = queries.ids[rows], -scores, candidates.ids[columns]
            matches = zip(*(column.tolist() for column in match_columns))
            for query_id, pairs in groupby(matches, itemgetter(0)):
                top_k[query_id] = _merge_top_k(
                    [top_k.get(query_id, []), sorted(p[1:] for p in pairs)], k
                )
    rows = [
        (query_id, *neighbour)
        for query_id, nearest in top_k.items()
        for neighbour in nearest
    ]
    schema = pa.struct(
        {"query_id": pa.int64(), "farness": pa.float64(), "vec_id": pa.int64()}
    )
    return pa.Table.from_struct_array(pa.array(rows, schema))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    projected = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return projected.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _count_blocks(vectors: DataFrame, values_per_block: int) -> int:
    n_values = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 1
    return math.ceil(n_values / values_per_block)


def _group_by_tile(
    vectors: DataFrame, axis: str, block_counts: dict[str, int]
) -> GroupedData:
    """Hash rows into blocks on ``axis``, replicate them along the other axis, and group by tile."""
    (other_axis,) = block_counts.keys() - {axis}
    block_ids = {
        axis: F.pmod(F.hash("vec_id"), F.lit(block_counts[axis])),
        other_axis: F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_axis] - 1))
        ),
    }
    columns = [block_ids[name].alias(name) for name in block_counts]
    width = F.size("embedding").alias("width")
    return vectors.select(width, *columns, "*").groupBy("width", *block_counts)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, values_per_block: int = 1 << 20
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``. A block holds about ``values_per_block``
    vector components. The score is the cosine similarity of the original vectors, with ties broken
    by the smaller id. Self-matches and pairs with different dimensions are excluded. Rows are
    dropped if their id is null, or their vector is null, zero or has a null or non-finite
    component. Duplicate ids are counted once, using their best score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_library(spark)
    n_query_blocks = _count_blocks(queries, values_per_block)
    cores = spark.sparkContext.defaultParallelism
    block_counts = {
        "row": n_query_blocks,
        "column": max(
            _count_blocks(candidates, values_per_block), cores // n_query_blocks
        ),
    }
    block_pairs = _group_by_tile(
        _filter_valid_vectors(queries), "row", block_counts
    ).cogroup(_group_by_tile(_filter_valid_vectors(candidates), "column", block_counts))
    partial_top_k = block_pairs.applyInArrow(
        lambda left, right: _search_blocks(left, right, k),
        "query_id bigint, farness double, vec_id bigint",
    )

    def rank_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for query_id, matches in groupby(rows, itemgetter(0)):
            top_k = []
            while chunk := sorted(
                row[1:] for row in islice(matches, _RECOMPUTED_PAIRS)
            ):
                top_k = _merge_top_k([top_k, chunk], k)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1):
                yield query_id, rank, vec_id, -neg_score

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = {"query_id": pa.int64(), "rank": pa.int32(), "vec_id": pa.int64()}
        rows = rank_neighbours(batches)
        while chunk := list(islice(rows, _RECOMPUTED_PAIRS)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(fields | {"score": pa.float64()}))
            )

    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        by_query,
        merge_partition,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
