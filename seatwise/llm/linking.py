"""Cluster near-duplicate documents by blocking on shared keys and verifying candidate pairs.

1. Exact duplicates are collapsed into one text, identified by their smallest id.
2. Each key is assigned an *anchor*, the smallest id that has the key. The texts with any of an
   anchor's keys form its *block*. Near-duplicates share dozens of keys but few anchors, so their
   shingles are shuffled only a few times, and blocks are not merged transitively.
3. Each block is searched in *tiles* of bounded size. A tile returns a row per text, never pairs.
   Members already known to be linked, such as those in one clique, need not be compared.
4. Connected components merge the results from all tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.cliques import find_cliques
from seatwise.llm.components import connected_components
from seatwise.llm.overlap_search import InvertedIndex
from seatwise.llm.ragged import Ragged
from seatwise.llm.tasks import (
    digest,
    doc_id,
    ship_library,
    checkpoint_to_storage,
    text_or_empty,
)


class TileSize(NamedTuple):
    """Approximate size limits for one part of a block. A tile holds one or two parts."""

    texts: int = 512
    shingles: int = 1 << 19


class ExactDuplicates(NamedTuple):
    """Documents grouped by identical text."""

    # doc_id, digest, n_rows
    documents: DataFrame
    # digest, doc_id (the smallest), copies, n_bytes
    texts: DataFrame


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def group_exact_duplicates(docs: DataFrame) -> ExactDuplicates:
    """Group documents by text digest.

    Rows with a null id are ignored. If an id has several texts, the lowest digest is used.
    """
    content = F.struct(
        digest(text_or_empty()), F.octet_length(text_or_empty()).alias("n_bytes")
    )
    by_id = docs.select(doc_id(), content.alias("content")).dropna().groupBy("doc_id")
    documents = by_id.agg(
        F.min("content").alias("content"), F.count("*").alias("n_rows")
    )
    documents = checkpoint_to_storage(
        documents.select("doc_id", "content.*", "n_rows"), "documents"
    )
    texts = documents.groupBy("digest", "n_bytes").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return ExactDuplicates(
        documents.drop("n_bytes"), checkpoint_to_storage(texts, "texts")
    )


def assign_blocks(keyed_texts: DataFrame) -> DataFrame:
    """Given ``doc_id`` and a ``keys`` array, return the ``anchors`` of each text that shares a key."""
    doc_keys = keyed_texts.select("doc_id", F.explode("keys").alias("key"))
    key_stats = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("n")
    )
    anchors = checkpoint_to_storage(
        key_stats.where(F.col("n") > 1).drop("n"), "anchors"
    )
    by_text = doc_keys.join(anchors, "key").groupBy("doc_id")
    return checkpoint_to_storage(
        by_text.agg(F.collect_set("anchor").alias("anchors")), "blocks"
    )


def _iter_tile_links(
    tile: pa.Table, has_two_parts: bool, threshold: Fraction
) -> Iterator[tuple]:
    """Yield each row index with its matches among the rows that precede it by size and id.

    In a two-part tile, rows are only compared across parts.
    """
    sizes = tile["size"].to_numpy()
    parts = tile["part"].to_numpy()
    rank = np.argsort(np.lexsort((tile["doc_id"].to_numpy(), sizes)))
    split = np.count_nonzero(parts == parts[0])
    low, high = range(split), range(split, len(tile))
    index = InvertedIndex(Ragged.from_binary(tile["shingles"], np.uint64))
    numer = threshold.numerator
    denom = threshold.denominator
    for queries, candidates in (
        [(low, high), (high, low)] if has_two_parts else [(low, low)]
    ):
        starts = candidates.start + np.searchsorted(
            sizes[candidates] * denom, sizes[queries] * numer
        )
        stops = candidates.start + np.searchsorted(rank[candidates], rank[queries])
        for query, start, stop in zip(queries, starts.tolist(), stops.tolist()):
            if start < stop:
                min_overlap = -(
                    -numer * (sizes[query] + sizes[start:stop]) // (numer + denom)
                )
                yield query, index.search(query, start, min_overlap)


def _search_tile(key: tuple, tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked text's root (smallest reachable id) and link count within the tile."""
    anchor, low_part, high_part = (value.as_py() for value in key)
    tile = tile.sort_by([(name, "ascending") for name in ("part", "size", "doc_id")])
    ids, copies, cliques = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "clique")
    )
    anchors = Ragged.from_lists(tile["anchors"])
    prior_anchors = anchors.where(anchors.values < anchor)
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for row, matches in _iter_tile_links(tile, low_part != high_part, threshold):
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        # Links within a clique have been counted already.
        matches = matches[cliques[matches] != cliques[row]]
        if len(matches) and len(prior_anchors[row]):
            # Count a pair that shares several blocks only in the one with the smallest anchor.
            match_anchors = prior_anchors.take(matches)
            matches = matches[
                match_anchors.where(
                    np.isin(match_anchors.values, prior_anchors[row])
                ).lengths
                == 0
            ]
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
    result = pa.table(
        {"anchor": tile["anchor"], "doc_id": ids, "root": roots, "links": link_counts}
    )
    return result.filter((roots != ids) | (link_counts > 0))


def _search(placed: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Search the tiles formed by pairing each member's ``part`` with every part in ``meets``."""
    ship_library(sets.sparkSession)
    rows = placed.select("doc_id", "clique", "anchors", "anchor", "part", "meets")
    rows = rows.join(sets, "doc_id").withColumn("meets", F.explode("meets"))
    tiles = rows.withColumns(
        {"low": F.least("part", "meets"), "high": F.greatest("part", "meets")}
    )
    links = tiles.groupBy("anchor", "low", "high").applyInArrow(
        lambda key, tile: _search_tile(key, tile, threshold),
        "anchor bigint, doc_id bigint, root bigint, links bigint",
    )
    return checkpoint_to_storage(links, "links")


def _parts(members: DataFrame, **conditions: Column) -> DataFrame:
    """Add a column per named condition with the number of parts a block's matching members need."""
    part_counts = [
        F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0))).alias(name)
        for name, condition in conditions.items()
    ]
    return members.join(
        checkpoint_to_storage(members.groupBy("anchor").agg(*part_counts), "parts"),
        "anchor",
    )


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per part, replicating the anchor into each."""
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    hashed_part = F.array(F.pmod(F.xxhash64("doc_id"), "parts"))
    parts = F.when(F.col("doc_id") == F.col("anchor"), all_parts).otherwise(hashed_part)
    return members.withColumn("part", F.explode(parts)).withColumn(
        "meets", F.array("part")
    )


def _build_pairwise_tiles(members: DataFrame, is_resolved: Column) -> DataFrame:
    """Pair each part with itself and every other, skipping comparisons between resolved members."""
    members = _parts(members, open=~is_resolved, closed=is_resolved)
    id_hash = F.xxhash64("doc_id")
    n_pending = F.col("open")
    n_resolved = F.col("closed")
    part = F.when(is_resolved, n_pending + F.pmod(id_hash, n_resolved)).otherwise(
        F.pmod(id_hash, n_pending)
    )
    paired_parts = F.sequence(
        F.lit(0), F.when(is_resolved, n_pending).otherwise(n_pending + n_resolved) - 1
    )
    return members.where(n_pending > 0).withColumns(
        {"part": part, "meets": paired_parts}
    )


def _find_all_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return rows of ``doc_id``, ``root`` and ``links``, counting every link exactly once."""
    large_blocks = members.where(F.col("parts") > 1)
    if large_blocks.isEmpty():
        return _search(_build_pairwise_tiles(members, F.lit(False)), sets, threshold)

    cliques = find_cliques(large_blocks, sets, threshold)
    members = members.join(cliques.drop("links"), "doc_id", "left")
    sizes = members.where(F.col("root").isNotNull()).groupBy("anchor", "root").count()
    largest = sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    members = members.join(
        checkpoint_to_storage(largest, "largest-cliques"), "anchor", "left"
    )
    members = checkpoint_to_storage(
        members.withColumn("clique", F.coalesce("root", "doc_id")), "members"
    )
    in_largest_clique = F.col("clique").eqNullSafe(F.col("largest"))
    links = _search(_build_pairwise_tiles(members, in_largest_clique), sets, threshold)
    return cliques.unionByName(links.drop("anchor"))


def _find_spanning_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return enough (``doc_id``, ``root``) edges to span every connected component."""
    links = _search(_build_anchor_tiles(members), sets, threshold)
    large_blocks = members.where(F.col("parts") > 1)
    if large_blocks.isEmpty():
        return links
    anchor_links = links.where(F.col("root") == F.col("anchor")).select(
        "anchor", "doc_id", "root"
    )
    large_blocks = large_blocks.join(anchor_links, ["anchor", "doc_id"], "left")
    reaches_anchor = F.coalesce("root", "doc_id") == F.col("anchor")
    return links.union(
        _search(_build_pairwise_tiles(large_blocks, reaches_anchor), sets, threshold)
    )


def link_blocks(
    blocks: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    count_links: bool,
    tile: TileSize,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for linked texts, plus ``links`` if ``count_links``.

    ``sets`` has one row per text with ``doc_id``, ``copies``, the ``size`` of its shingle set, and
    ``shingles``, which must include at least every shingle shared with another text.

    Large groups of very similar texts take linear time. When links are counted, the members of a
    block's largest clique are not compared with each other. Otherwise this applies to all members
    found to be connected to the anchor, which also covers sparser clusters. Both modes produce
    the same components.
    """
    load = F.least(
        F.greatest(F.col("size") / tile.shingles, F.lit(1 / tile.texts)), F.lit(1.0)
    )
    members = blocks.join(sets.select("doc_id", load.alias("load")), "doc_id")
    members = members.select(
        "*", F.explode("anchors").alias("anchor"), doc_id().alias("clique")
    )
    members = _parts(members, parts=F.lit(True))
    links = (_find_all_links if count_links else _find_spanning_links)(
        members, sets, threshold
    )
    components = connected_components(links.select("doc_id", "root"))
    if not count_links:
        return components
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return link_counts.join(components, "doc_id", "left")


def expand_to_documents(
    copies: ExactDuplicates, sizes: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each text's ``size``, component and link count to all its exact duplicates.

    A document with no shingles has no links and forms its own component.
    """
    texts = copies.texts.join(sizes, "doc_id").join(components, "doc_id", "left")
    texts = texts.withColumn("component_id", F.coalesce("component_id", "doc_id")).drop(
        "doc_id"
    )
    has_shingles = F.col("size") > 0
    columns = [
        F.col("size").alias("n_shingles"),
        F.when(has_shingles, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    ]
    if "links" in components.columns:
        n_links = F.zeroifnull("links") + F.col("copies") - 1
        columns.append(F.when(has_shingles, n_links).otherwise(0).alias("n_links"))
    documents = copies.documents.join(
        checkpoint_to_storage(texts, "text-groups"), "digest"
    )
    return documents.select("doc_id", *columns, "n_rows")
