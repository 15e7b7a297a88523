import hashlib
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.llm import cliques, linking
from seatwise.llm.components import connected_components
from seatwise.llm.jaccard import jaccard_join, deduplicate_by_group
from seatwise.llm.linking import TileSize
from seatwise.llm.minhash import (
    MinHash,
    fingerprint_to_hex,
    estimate_jaccard,
    near_duplicates,
    with_fingerprints,
)
from seatwise.llm.overlap_search import InvertedIndex, merge_skip
from seatwise.llm.ragged import Ragged
from seatwise.sources.scratch import get_checkpoint_folder
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_groups,
    documents,
    near_duplicate_rows,
    edge_case_rows,
    generate_text,
    make_near_duplicate,
    shingle_set,
)

SMALL_TILES = TileSize(texts=7, shingles=1000)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 900)), st.integers(1, 4))),
    st.integers(1, 9),
)
def test_merge_skip_finds_values_meeting_min_weight(postings, min_weight):
    totals = Counter(
        value for values, weight in postings for value in [*values] * weight
    )
    actual = merge_skip(
        [np.int64(sorted(v)) for v, _ in postings], [w for _, w in postings], min_weight
    )
    assert list(zip(*actual)) == sorted(
        item for item in totals.items() if item[1] >= min_weight
    )


@pytest.mark.parametrize("needed", [1, 60, 150, 165])
def test_index_search_finds_sets_meeting_min_overlap(needed):
    rng = random.Random(needed)
    sets = [
        set(rng.sample(range(200), rng.choice([0, 3, 80, 180]))) for _ in range(400)
    ]
    values = np.uint64([value for members in sets for value in members])
    index = InvertedIndex(Ragged.from_lengths(values, list(map(len, sets))))
    for query in range(350, 400):
        min_overlaps = needed + np.arange(300) % 3
        expected = [
            n
            for n in range(20, 320)
            if len(sets[query] & sets[n]) >= min_overlaps[n - 20]
        ]
        assert index.search(query, 20, min_overlaps).tolist() == expected


def test_connected_components_of_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(100), 100)
    star = [(900, n) for n in range(200, 260)]
    edges = [*zip(chain, chain[1:]), *star, (7000, 7000), (None, 8000)]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 900]
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "width, threshold, tile", [(4, "0.85", TileSize()), (5, "0.8", SMALL_TILES)]
)
def test_jaccard_join_matches_brute_force(
    spark, as_on_a_cluster, width, threshold, tile
):
    docs = documents(spark, near_duplicate_rows())
    actual = jaccard_join(docs, width, float(threshold), chunk_bytes=30_000, tile=tile)
    assert_same_rows(
        actual.drop("n_rows"),
        brute_force_groups(near_duplicate_rows(), width, threshold),
    )


@pytest.mark.parametrize(
    "find",
    [
        lambda docs: jaccard_join(docs, count_links=False, tile=SMALL_TILES),
        lambda docs: near_duplicates(docs, tile=SMALL_TILES),
    ],
    ids=["join", "minhash"],
)
def test_groups_without_link_counts_match_brute_force(spark, find):
    expected = [row[:3] for row in brute_force_groups(near_duplicate_rows(), 5, "0.8")]
    assert_same_rows(
        find(documents(spark, near_duplicate_rows())).drop("n_rows"), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    actual = jaccard_join(documents(spark, rows), width=1, threshold=0.85)
    assert_same_rows(actual, [(1, 20, 1, 1, 1), (2, 17, 1, 1, 1), (3, 16, 3, 0, 1)])


@pytest.fixture
def placed(monkeypatch):
    """Record the number of text-to-tile assignments in each search call."""
    counts, original_search = [], linking._search

    def search_spy(members, *args):
        counts.append(members.selectExpr("explode(meets)").count())
        return original_search(members, *args)

    monkeypatch.setattr(linking, "_search", search_spy)
    return counts


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 59), max_size=9)),
    st.sampled_from(["0.5", "0.85", "1"]),
)
def test_texts_near_centre_form_a_clique(edits, threshold):
    sets = [set(range(40)) ^ edit for edit in [set(), *edits]]
    packed = [np.uint64(sorted(shingles)).tobytes() for shingles in sets]
    texts = dict.fromkeys(["anchor", "doc_id", "copies"], range(len(sets)))
    texts = pa.table(texts | {"size": list(map(len, sets)), "shingles": packed})
    near_centre = cliques._filter_near_centre(
        texts, pa.table({"centre": packed[:1]}), Fraction(threshold)
    )
    clique = [sets[doc_id] for doc_id in near_centre["doc_id"].to_pylist()]
    assert sets[0] in clique
    assert all(
        len(a & b) >= Fraction(threshold) * len(a | b)
        for a, b in combinations(clique, 2)
    )


def test_link_counting_scales_linearly_for_large_near_duplicate_group(spark, placed):
    rows = [(n, make_near_duplicate(generate_text(0, 200), n, 1)) for n in range(400)]
    rows += [
        (-n, make_near_duplicate(generate_text(0, 200), 1000 + n, 2 + n % 3))
        for n in range(1, 8)
    ]
    rows += [(500, rows[3][1]), (501, rows[-1][1])]
    actual = jaccard_join(documents(spark, rows), tile=TileSize(texts=10))
    assert_same_rows(actual.drop("n_rows"), brute_force_groups(rows, 5, "0.8"))
    # A tiled all-pairs comparison would replicate each text to 40 tiles in every block containing it.
    assert sum(placed) < 10 * len(rows)


def test_large_near_duplicate_group_skips_all_pairs_comparison(spark, placed):
    docs = documents(
        spark, [(n, f"{generate_text(0, 200)} tail{n}") for n in range(700)]
    )
    groups = jaccard_join(docs, count_links=False, tile=TileSize(texts=10))
    assert groups.select("component_id").distinct().collect() == [(0,)]
    assert sum(placed) < 2 * 700


@pytest.mark.parametrize("find", [jaccard_join, near_duplicates])
def test_handles_duplicate_and_null_ids(spark, find):
    rows = [*edge_case_rows(), (60, generate_text(50))]
    docs = documents(spark, rows)
    groups = find(docs)
    singletons = [(doc_id, doc_id, 1) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected_groups = [*singletons, (50, 50, 2), (51, 51, 2), (60, 50, 1)]
    assert_same_rows(groups.select("doc_id", "component_id", "n_rows"), expected_groups)

    canonical = min(
        generate_text(51),
        generate_text(52),
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    expected_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(50)),
        (51, canonical),
        (None, generate_text(53)),
        (None, None),
    ]
    assert_same_rows(
        deduplicate_by_group(docs, groups).select("doc_id", "text"), expected_docs
    )


@pytest.mark.parametrize("find", [jaccard_join, near_duplicates])
def test_empty_table_returns_no_rows_and_leaves_only_result_checkpoint(spark, find):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    markers_before = set(checkpoint_dir.rglob("_SUCCESS"))
    assert find(documents(spark, [])).collect() == []
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - markers_before) == 1


def test_minhash_estimates_jaccard_similarity(spark):
    pairs = [
        (generate_text(n, 400), make_near_duplicate(generate_text(n, 400), n, 3 * n))
        for n in range(40)
    ]
    pairs += [(text, text) for text in EDGE_CASE_TEXTS] + [(None, ""), ("", "word")]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").selectExpr(
        "*", "1 as left"
    )
    df = with_fingerprints(pairs_df, {"left": "a", "right": "b"})
    df = df.select(
        "a", "b", estimate_jaccard("left", "right"), fingerprint_to_hex("left")
    )
    errors = []
    for a, b, estimate, fingerprint_hex in df.collect():
        left, right = shingle_set(a, 5), shingle_set(b, 5)
        errors.append(
            estimate - (len(left & right) / len(left | right) if left != right else 1)
        )
        assert len(bytes.fromhex(fingerprint_hex)) == 4 * 128
    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.02


def test_band_size_is_largest_that_meets_target_recall():
    assert MinHash().band_rows(0.8, 0.995) == 6
    assert MinHash().band_rows(1.0, 0.995) == 128
