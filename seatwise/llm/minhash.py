"""MinHash fingerprints and near-duplicate detection with locality-sensitive hashing (LSH)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm import linking
from seatwise.llm.hashing import GOLDEN_RATIO_64, mix64, shingles
from seatwise.llm.ragged import Ragged
from seatwise.llm.tasks import (
    CHUNK_BYTES,
    digest,
    doc_id,
    join_text_metadata,
    leaving_only_its_result,
    map_texts,
    ship_library,
    checkpoint_to_storage,
    text_or_empty,
)


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Fingerprints are only comparable if computed with the same settings."""

    width: int = 5
    permutations: int = 128
    seed: int = 0

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return the minimum hash per set and permutation. Empty sets get the maximum value.

        The permutations are multiply-add-shift hashes of 32-bit keys, a strongly universal family.
        """
        hash_params = mix64(
            (np.arange(2 * self.permutations, dtype=np.uint64) + 1) * GOLDEN_RATIO_64
            + self.seed
        )
        keys = sets.values >> 32
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        permuted = np.empty_like(keys)
        min_hashes = np.full(
            (self.permutations, len(sets)), np.iinfo(np.uint64).max, np.uint64
        )
        for row, (multiplier, offset) in zip(min_hashes, hash_params.reshape(-1, 2)):
            np.multiply(keys, multiplier, out=permuted)
            permuted += offset
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return (min_hashes.T >> 32).astype(np.uint32, order="C")

    def band_rows(self, threshold: float, recall: float) -> int:
        """Return the most rows per band that achieve ``recall`` at ``threshold``, or 1 if none do."""
        band_sizes = range(1, self.permutations + 1)
        miss_prob = {
            rows: (1 - threshold**rows) ** (self.permutations // rows)
            for rows in band_sizes
        }
        return max(
            (rows for rows in band_sizes if miss_prob[rows] <= 1 - recall), default=1
        )


def _hash_bands(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band's index and values into an LSH bucket key."""
    n_bands = signatures.shape[1] // rows_per_band
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(rows_per_band):
        keys = mix64(
            keys + signatures[:, row : n_bands * rows_per_band : rows_per_band]
        )
    return keys.view(np.int64)


def with_fingerprints(
    df: DataFrame, text_cols: Mapping[str, Column | str], minhash: MinHash = MinHash()
) -> DataFrame:
    """Add an integer array fingerprint for each output name and text column in ``text_cols``.

    Existing columns with those names are replaced. Identical texts have identical fingerprints,
    and texts that are null, empty or contain no words all share the same one.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf("array<int>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = Ragged.from_binary(texts).chunks(CHUNK_BYTES)
        signatures = [
            minhash.signatures(shingles(chunk, minhash.width)) for chunk in chunks
        ]
        values = np.concatenate(signatures).ravel().view(np.int32)
        return Ragged(
            values, np.arange(len(texts) + 1) * minhash.permutations
        ).to_lists()

    return df.withColumns(
        {name: fingerprint(text_col) for name, text_col in text_cols.items()}
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two fingerprints match."""
    matches = F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    return F.size(matches) / F.size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a hex string with eight digits per value."""
    digits = F.transform(
        fingerprint, lambda value: F.right(F.hex(value + (1 << 33)), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


@leaving_only_its_result
def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold: float = 0.8,
    recall: float = 0.995,
    tile: linking.TileSize = linking.TileSize(),
) -> DataFrame:
    """Cluster near-duplicate documents using MinHash LSH.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_rows`` for each document.

    Texts that share a band are candidates, and are linked if the exact Jaccard similarity of their
    shingles is at least ``threshold``, so there are no false positives. A pair at the threshold is
    found with probability at least ``recall``, and a more similar pair almost certainly. Nulls,
    short texts and duplicate rows are handled as in ``jaccard.jaccard_join``.
    """
    exact_threshold = linking.exact_threshold(threshold)
    rows_per_band = minhash.band_rows(threshold, recall)
    duplicates = linking.group_exact_duplicates(docs)
    join_keys = ["doc_id", "digest"]
    texts = docs.select(doc_id(), digest(text_or_empty()), "text")

    def compute_band_keys(chunk: Ragged) -> tuple[np.ndarray, pa.Array]:
        sets = shingles(chunk, minhash.width).distinct()
        keys = _hash_bands(minhash.signatures(sets), rows_per_band)[sets.lengths > 0]
        key_counts = (sets.lengths > 0) * keys.shape[1]
        return sets.lengths, Ragged.from_lengths(keys.ravel(), key_counts).to_lists()

    def compute_shingle_sets(chunk: Ragged) -> tuple[np.ndarray, pa.Array]:
        sets = shingles(chunk, minhash.width).distinct()
        return sets.lengths, sets.to_binary()

    band_keys = map_texts(
        texts, compute_band_keys, "size bigint, keys array<bigint>", join_keys
    )
    band_keys = checkpoint_to_storage(
        band_keys.join(duplicates.texts, join_keys).dropDuplicates(join_keys), "bands"
    )
    blocks = linking.assign_blocks(band_keys)

    candidate_ids = duplicates.texts.join(blocks, "doc_id", "left_semi").select(
        *join_keys, "copies"
    )
    candidates = join_text_metadata(texts, candidate_ids, join_keys, "inner")
    sets = map_texts(
        candidates,
        compute_shingle_sets,
        "size bigint, shingles binary",
        ["doc_id", "copies"],
    )
    sets = checkpoint_to_storage(sets.dropDuplicates(["doc_id"]), "shingle-sets")
    components = linking.link_blocks(blocks, sets, exact_threshold, False, tile)
    return linking.expand_to_documents(
        duplicates, band_keys.select("doc_id", "size"), components
    )
