"""Deduplicate lines across documents to remove boilerplate such as menus, notices and signatures.

Only hashes and positions are shuffled. The output is a small bitmap per document, which can be
stored, inspected, or applied to the texts the next time they are read.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.ragged import Ragged, run_offsets
from seatwise.llm.tasks import (
    iter_text_chunks,
    join_text_metadata,
    map_batches,
    row_key,
    checkpoint_to_storage,
)

_OCCURRENCE_COLUMNS = (
    "hash binary, doc_id bigint, text_hash bigint, position int, lost boolean"
)
_LINE_DTYPE = np.dtype([("hash", "V16"), ("row", np.int32), ("position", np.int32)])


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. Matching ignores surrounding whitespace and ASCII case."""

    # Lines shorter than this (in code points, after stripping whitespace) are always kept.
    min_chars: int = 20
    # A line is only deduplicated if it appears in at least this many documents.
    min_documents: int = 2
    # One document, the owner, keeps the line: the one with the largest id if set, else the smallest.
    largest_id_keeps: bool = False
    # Whether the owner keeps all its occurrences of the line, or only the first.
    owner_keeps_repeats: bool = True


def pack_bitmap(dropped: Iterable[int]) -> bytes:
    """Run-length encode dropped line positions as varints, alternating kept and dropped runs.

    Lines after the last run are implicitly kept.
    """
    dropped = set(dropped)
    drop_mask = (
        position in dropped for position in range(max(dropped, default=-1) + 1)
    )
    packed = bytearray(b"\0" if 0 in dropped else b"")
    for _, run in groupby(drop_mask):
        length = sum(1 for _ in run)
        while length > 0x7F:
            packed.append(0x80 | length & 0x7F)
            length >>= 7
        packed.append(length)
    return bytes(packed)


def unpack_bitmap(bitmap: bytes, n_lines: int) -> list[bool]:
    """Decode a bitmap into a mask that is True for each line to keep."""
    keep_mask, is_kept, length, shift = [], True, 0, 0
    for byte in bitmap:
        length = length | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            keep_mask += [is_kept] * length
            is_kept, length, shift = not is_kept, 0, 0
    return keep_mask + [True] * (n_lines - len(keep_mask))


def _iter_candidate_lines(
    texts: Ragged, min_chars: int
) -> Iterator[tuple[bytes, int, int]]:
    for row, text in enumerate(texts):
        for position, line in enumerate(text.tobytes().lower().split(b"\n")):
            key = line.strip()
            if len(key.decode(errors="replace")) >= min_chars:
                yield xxhash.xxh3_128_digest(key), row, position


def _extract_line_occurrences(
    batch: pa.RecordBatch, rule: LineDedupRule
) -> pa.RecordBatch:
    """Return the occurrences of lines of at least ``min_chars``, skipping duplicate input rows.

    Only the batch's first ``min_documents`` documents containing a line are needed to deduplicate
    it globally. Occurrences in the others are certain to be dropped, so they are flagged ``lost``
    and rekeyed by document. This keeps very common lines from skewing a range partition.
    """
    lines = np.fromiter(
        _iter_candidate_lines(Ragged.from_binary(batch["text"]), rule.min_chars),
        _LINE_DTYPE,
    )
    sort_order = "descending" if rule.largest_id_keeps else "ascending"
    doc_rank = np.int64(pc.rank(batch["doc_id"], sort_order, tiebreaker="dense"))
    ids = batch["doc_id"].fill_null(0).to_numpy()
    text_hashes = batch["text_hash"].to_numpy()
    distinct_rows = np.unique([doc_rank, text_hashes], axis=1, return_index=True)[1]
    lines = lines[np.isin(lines["row"], distinct_rows)]

    hash_low, hash_high = lines["hash"].copy().view(np.int64).reshape(-1, 2).T
    lines = lines[np.lexsort((doc_rank[lines["row"]], hash_low, hash_high))]
    rows = lines["row"]
    offsets = run_offsets(lines["hash"])
    doc_index = np.cumsum(np.diff(doc_rank[rows], prepend=0) != 0)
    drop_mask = (
        doc_index - doc_index[offsets[:-1]].repeat(np.diff(offsets))
        >= rule.min_documents
    )
    lines["hash"][drop_mask] = np.column_stack([text_hashes ^ ids, ids]).view("V16")[
        rows[drop_mask], 0
    ]
    columns = {
        "hash": pa.array(lines["hash"].tolist(), pa.binary()),
        "doc_id": batch["doc_id"].take(rows),
        "text_hash": text_hashes[rows],
        "position": lines["position"],
        "lost": drop_mask,
    }
    return pa.record_batch(columns)


def _find_lines_to_drop(occurrences: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the occurrences to drop, scanning each hash range in document and line order."""
    doc_order = (F.desc_nulls_last if rule.largest_id_keeps else F.asc_nulls_last)(
        "doc_id"
    )
    ordered = occurrences.repartitionByRange("hash").sortWithinPartitions(
        "hash", doc_order, "position"
    )
    window = Window.partitionBy("hash").orderBy(doc_order, "position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.row_number().over(window) == 1
    doc_id = F.col("doc_id")
    is_kept = doc_id.eqNullSafe(F.first(doc_id).over(full_window))
    if not rule.owner_keeps_repeats:
        is_kept &= F.col("position") == F.first("position").over(full_window)
    flagged = ordered.withColumns(
        {
            "spared": is_kept,
            "new_holder": is_first | ~doc_id.eqNullSafe(F.lag(doc_id).over(window)),
        }
    ).withColumn("holders", F.count_if("new_holder").over(full_window))
    return flagged.where(
        F.col("lost") | (F.col("holders") >= rule.min_documents) & ~F.col("spared")
    )


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``row_key`` (id and text hash) and ``bitmap`` for each document with lines to drop.

    Lines are split on ``\\n`` and compared by 128-bit hash. Rows with the same id count as one
    document. So do all rows with a null id, which keep a line only if no other document has it.
    """
    if rule.min_documents < 1:
        raise ValueError("min_documents must be at least 1")

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_line_occurrences(batch, rule) for batch in batches)

    def encode_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = pa.array(
                map(pack_bitmap, batch["dropped"].to_pylist()), pa.binary()
            )
            yield pa.record_batch([batch["row_key"], bitmaps], ["row_key", "bitmap"])

    texts = docs.select(row_key(), "text").select("row_key.*", "text")
    # Checkpoint because range partitioning reads the hashes an extra time to sample boundaries.
    occurrences = checkpoint_to_storage(
        map_batches(texts, hash_lines, _OCCURRENCE_COLUMNS), "line-hashes"
    )
    dropped_by_doc = (
        _find_lines_to_drop(occurrences, rule)
        .groupBy(F.struct("doc_id", "text_hash").alias("row_key"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    return map_batches(
        dropped_by_doc,
        encode_bitmaps,
        "row_key struct<doc_id: bigint, text_hash: bigint>, bitmap binary",
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove the lines that each document's bitmap marks as dropped.

    Returns ``keep_cols``, the filtered ``text``, the original ``n_lines`` and ``n_dropped``.
    A null or empty text counts as one empty line and is returned unchanged. A text with every
    line dropped becomes empty. Duplicate rows get the same result.
    """
    keep_cols = [
        name for name in keep_cols if name not in ("text", "n_lines", "n_dropped")
    ]
    rows = docs.select(F.struct(*keep_cols).alias("kept"), "text", row_key())
    rows = join_text_metadata(rows, bitmaps, ["row_key"], "left")

    def filter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_chunks(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            line_counts = []
            drop_counts = []
            for row, bitmap in enumerate(batch["bitmap"].to_pylist()):
                lines = (texts[row] or b"").split(b"\n")
                keep_mask = unpack_bitmap(bitmap or b"", len(lines))
                texts[row] = texts[row] and b"\n".join(compress(lines, keep_mask))
                line_counts.append(len(lines))
                drop_counts.append(keep_mask.count(False))
            filtered = pa.array(texts, pa.binary()).view(pa.string())
            yield pa.record_batch(
                [batch["kept"], filtered, line_counts, drop_counts], schema.names
            )

    schema = (
        rows.select("kept", "text")
        .schema.add("n_lines", "long")
        .add("n_dropped", "long")
    )
    result = map_batches(rows.select("kept", "text", "bitmap"), filter_lines, schema)
    return result.select("kept.*", "text", "n_lines", "n_dropped")
