"""An exact Jaccard self-join on word shingles, using T-occurrence search.

Under a global shingle order, two sufficiently similar sets must share a shingle in their prefixes
(prefix filtering). Ascending document frequency is the best order: most documents then have only
unique shingles in their prefix and are pruned. The rest are blocked by their prefix shingles and
compared on their full sets; see ``linking`` and ``overlap_search``.

Shingles are counted in packed arrays. Each chunk of documents pre-aggregates its counts and emits
every distinct shingle once, so very common passages do not cause skew.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.frames import first_row_per_key, stack
from seatwise.llm import linking
from seatwise.llm.hashing import shingles
from seatwise.llm.ragged import Ragged, concat_ranges, run_offsets
from seatwise.llm.tasks import (
    CHUNK_BYTES,
    digest,
    doc_id,
    join_text_metadata,
    leaving_only_its_result,
    ship_library,
    checkpoint_to_storage,
    text_or_empty,
)

_COUNT_COLUMNS = "bucket bigint, chunk bigint, tags binary, counts binary"
_SET_COLUMNS = (
    "doc_id bigint, copies bigint, size bigint, shingles binary, keys array<bigint>"
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_ROW_BYTES = 64


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    """Computes the document frequency of each shingle in three stages.

    Shingles are keyed by bucket and a 32-bit tag. A collision inflates the frequency of both
    shingles consistently across all documents, which adds a little work but never loses a link.
    """

    width: int
    threshold: Fraction
    buckets: int

    def _sets(self, rows: pa.Table, texts: pa.Table) -> Ragged:
        selected_texts = rows["text"].take(pc.index_in(texts["digest"], rows["digest"]))
        chunks = Ragged.from_binary(selected_texts).chunks(CHUNK_BYTES)
        empty = Ragged.from_lengths(np.empty(0, np.uint64), [])
        return Ragged.stack(
            [empty, *(shingles(chunk, self.width).distinct() for chunk in chunks)]
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys with the bucket in the high 32 bits and the tag in the low 32 bits."""
        packed_keys = hashes >> 32
        packed_keys *= np.uint64(self.buckets)
        packed_keys &= ~_LOW_32_MASK
        packed_keys |= hashes.astype(np.uint32)
        return packed_keys

    def count_chunk(self, key: tuple, rows: pa.Table, texts: pa.Table) -> pa.Table:
        """Return one row per bucket with the chunk's tags and their local document frequencies."""
        packed_keys = np.sort(self._cells(self._sets(rows, texts).values))
        runs = run_offsets(packed_keys)
        packed_keys = packed_keys[runs[:-1]]
        bucket_offsets = run_offsets(packed_keys >> 32)
        return pa.table(
            {
                "bucket": (packed_keys[bucket_offsets[:-1]] >> 32).view(np.int64),
                "chunk": pa.repeat(key[0], len(bucket_offsets) - 1),
                "tags": Ragged(
                    packed_keys.astype(np.uint32), bucket_offsets
                ).to_binary(),
                "counts": Ragged(
                    np.diff(runs).astype(np.uint32), bucket_offsets
                ).to_binary(),
            }
        )

    @staticmethod
    def total_bucket(partials: pa.Table) -> pa.Table:
        """Return each chunk's tags that occur in multiple texts, with their corpus-wide counts."""
        tags = Ragged.from_binary(partials["tags"], np.uint32)
        counts = Ragged.from_binary(partials["counts"], np.uint32).values
        sorted_keys = np.sort(
            tags.values.astype(np.int64) << 31 | np.arange(len(counts))
        )
        runs = run_offsets(sorted_keys >> 31)
        indices = sorted_keys & 0x7FFFFFFF
        sums = Ragged(counts[indices], runs).sums()
        totals = np.empty_like(counts)
        totals[indices] = sums.clip(max=1 << 31).repeat(np.diff(runs))
        columns = {"tags": tags, "counts": Ragged(totals, tags.offsets)}
        shared = {
            name: column.where(totals > 1).to_binary()
            for name, column in columns.items()
        }
        return pa.table(
            {"bucket": partials["bucket"], "chunk": partials["chunk"], **shared}
        )

    def order_chunk(self, rows: pa.Table, metadata: pa.Table) -> pa.Table:
        """Return each text's set size and, for match candidates, its shared shingles and prefix."""
        texts = metadata.filter(pc.is_valid(metadata["digest"]))
        totals = metadata.filter(pc.is_valid(metadata["bucket"])).sort_by("bucket")
        tags = Ragged.from_binary(totals["tags"], np.uint32)
        packed_keys = (
            totals["bucket"].to_numpy().astype(np.uint64)[tags.owners] << 32
            | tags.values
        )
        counts = np.append(
            Ragged.from_binary(totals["counts"], np.uint32).values, np.uint32(1)
        )

        sets = self._sets(rows, texts)
        indices = pc.index_in(
            self._cells(sets.values), pa.array(packed_keys)
        ).fill_null(-1)
        doc_freqs = counts[indices.to_numpy()]
        min_overlap = -(
            -sets.lengths * self.threshold.numerator // self.threshold.denominator
        )
        prefix_lens = np.maximum(
            Ragged(doc_freqs > 1, sets.offsets).sums() - min_overlap.clip(1) + 1, 0
        )
        can_match = (doc_freqs > 1) & np.repeat(prefix_lens > 0, sets.lengths)
        shared = sets.where(can_match)
        rarest_first = shared.values[np.lexsort((doc_freqs[can_match], shared.owners))]
        prefix_keys = rarest_first[
            concat_ranges(shared.offsets[:-1], prefix_lens)
        ].view(np.int64)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "copies": texts["copies"],
                "size": sets.lengths,
                "shingles": shared.to_binary(),
                "keys": Ragged.from_lengths(prefix_keys, prefix_lens).to_lists(),
            }
        )


def _build_ordered_shingle_sets(
    docs: DataFrame, texts: DataFrame, width: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    ship_library(spark)
    n_bytes = (
        texts.agg(F.sum((F.col("n_bytes") + _ROW_BYTES) * F.col("copies"))).first()[0]
        or 0
    )
    n_chunks = max(
        math.ceil(n_bytes / chunk_bytes), spark.sparkContext.defaultParallelism
    )
    chunk_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks)).alias("chunk")
    counter = _ShingleFrequencyCounter(width, threshold, buckets=n_chunks)

    # Both passes over the texts reuse the same shuffle.
    def cogroup_with_texts(metadata: DataFrame):
        rows = docs.select(doc_id(), text_or_empty()).where(F.col("doc_id").isNotNull())
        rows = rows.select(chunk_id, digest(F.col("text")), "text")
        return rows.groupBy("chunk").cogroup(metadata.groupBy("chunk"))

    text_metadata = texts.select(chunk_id, "digest", "doc_id", "copies")
    partial_counts = cogroup_with_texts(text_metadata).applyInArrow(
        lambda key, rows, metadata: counter.count_chunk(key, rows, metadata),
        _COUNT_COLUMNS,
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        counter.total_bucket, _COUNT_COLUMNS
    )
    return cogroup_with_texts(stack([text_metadata, totals])).applyInArrow(
        lambda rows, metadata: counter.order_chunk(rows, metadata), _SET_COLUMNS
    )


@leaving_only_its_result
def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    chunk_bytes: int = 8 << 20,
    tile: linking.TileSize = linking.TileSize(),
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles meet a Jaccard ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component), ``n_links`` (if ``count_links`` is set) and ``n_rows`` (the number
    of rows with its id). Disable ``count_links`` if only the groups are needed: large, loosely
    linked groups are then much cheaper. A task needs about twenty times ``chunk_bytes`` of memory;
    at terabyte scale, raise it as far as memory allows to keep the packed arrays long.

    Words are split on ASCII whitespace, with A-Z lower-cased. Shingles are compared by 64-bit
    hashes. A text with fewer than ``width`` words is one shingle; a null or blank text has none and
    is never linked. The threshold is inclusive. Rows with a null id are ignored, and rows sharing
    an id are one document; if their texts differ, the text with the lowest SHA-256 is used.
    """
    fraction = linking.exact_threshold(threshold)
    exact_groups = linking.group_exact_duplicates(docs)
    sets = checkpoint_to_storage(
        _build_ordered_shingle_sets(
            docs, exact_groups.texts, width, fraction, chunk_bytes
        ),
        "shingle-sets",
    )
    blocks = linking.assign_blocks(sets)
    linked = linking.link_blocks(blocks, sets.drop("keys"), fraction, count_links, tile)
    return linking.expand_to_documents(
        exact_groups, sets.select("doc_id", "size"), linked
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row for the smallest id in each group.

    ``groups`` is the result of :func:`jaccard_join` or ``minhash.near_duplicates``. Rows with a
    null id belong to no group and are kept.
    """
    is_root = F.col("doc_id") == F.col("component_id")
    duplicates = groups.where(~is_root | (F.col("n_rows") > 1)).select(
        "doc_id", is_root.alias("leads")
    )
    duplicates = checkpoint_to_storage(duplicates, "duplicates")
    rows = docs.select(doc_id(), F.struct("*").alias("row"))
    root_rows = join_text_metadata(
        rows, duplicates.where("leads"), ["doc_id"], "left_semi"
    )
    deduped = first_row_per_key(
        root_rows, ["doc_id"], F.sha2(F.coalesce("row.text", F.lit("")), 256)
    )
    return (
        join_text_metadata(rows, duplicates, ["doc_id"], "left_anti")
        .union(deduped)
        .select("row.*")
    )
