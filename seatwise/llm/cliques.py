"""Find cliques of near-duplicate texts without pairwise comparisons.

Take any set C as a centre. If one text is missing m elements of C and has e extra elements, and a
second text has m' and e', their intersection is at least |C| - m - m' and their union is at most
|C| + e + e'. So all texts with m + t*e <= (1 - t)*|C| / 2 have a pairwise Jaccard similarity of at
least t, and their link counts follow from the clique size. A poor centre makes the clique smaller,
but never causes false positives.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.ragged import Ragged
from seatwise.llm.tasks import ship_library, checkpoint_to_storage


def _majority_elements(texts: pa.Table) -> pa.Table:
    """Build a centre from the shingles found in most texts, which excludes per-text edits."""
    elements = Ragged.from_binary(texts["shingles"], np.uint64).values
    elements, doc_freqs = np.unique(elements, return_counts=True)
    centre = pa.array([elements[2 * doc_freqs > len(texts)].tobytes()])
    return texts.select(["anchor", "parts"]).slice(0, 1).append_column("centre", centre)


def _filter_near_centre(
    texts: pa.Table, centres: pa.Table, threshold: Fraction
) -> pa.Table:
    centre = Ragged.from_binary(centres["centre"], np.uint64).values
    sets = Ragged.from_binary(texts["shingles"], np.uint64)
    overlap = Ragged(np.isin(sets.values, centre), sets.offsets).sums()
    numer = threshold.numerator
    denom = threshold.denominator
    distance = denom * (len(centre) - overlap) + numer * (
        texts["size"].to_numpy() - overlap
    )
    is_near = 2 * distance <= (denom - numer) * len(centre)
    return texts.select(["anchor", "doc_id", "copies"]).filter(is_near)


def find_cliques(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``doc_id``, ``root`` and the in-clique link count ``links`` for each clique member.

    ``root`` is the smallest id in the clique. ``members`` has a ``doc_id``, a block's ``anchor``,
    and ``parts``, the number of partitions to split the block into. ``sets`` has each text's
    ``copies``, ``size`` and ``shingles``. A block's centre is computed from the partition that
    contains its anchor, and every member is compared with it. A text that is close to several
    centres is assigned to the clique with the smallest anchor.
    """
    ship_library(sets.sparkSession)
    doc_part, anchor_part = (
        F.pmod(F.xxhash64(name), "parts") for name in ("doc_id", "anchor")
    )
    texts = members.select("doc_id", "anchor", "parts", doc_part.alias("part")).join(
        sets, "doc_id"
    )

    samples = texts.where(F.col("part") == anchor_part).groupBy("anchor")
    centres = samples.applyInArrow(
        _majority_elements, "anchor bigint, parts bigint, centre binary"
    )
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    centres = checkpoint_to_storage(centres, "centres").withColumn("part", all_parts)

    cogrouped = texts.groupBy("anchor", "part").cogroup(
        centres.groupBy("anchor", "part")
    )
    near_centre = cogrouped.applyInArrow(
        lambda partition, centre: _filter_near_centre(partition, centre, threshold),
        "anchor bigint, doc_id bigint, copies bigint",
    )
    assigned = near_centre.groupBy("doc_id", "copies").agg(
        F.min("anchor").alias("anchor")
    )
    assigned = checkpoint_to_storage(assigned, "clique-members")
    sizes = assigned.groupBy("anchor").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("n")
    )
    cliques = assigned.join(checkpoint_to_storage(sizes, "clique-sizes"), "anchor")
    link_count = (F.col("n") - F.col("copies")).alias("links")
    return checkpoint_to_storage(
        cliques.select("doc_id", "root", link_count), "cliques"
    )
