import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise import frames
from seatwise.llm import lines
from seatwise.llm.lines import (
    LineDedupRule,
    apply_bitmaps,
    build_keep_bitmaps,
    pack_bitmap,
    unpack_bitmap,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text


def brute_force(rows, rule: LineDedupRule) -> list[tuple]:
    def get_line_keys(text):
        return [
            line.strip().lower().decode() for line in (text or "").encode().split(b"\n")
        ]

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in get_line_keys(text):
            doc_ids_by_key[key].add(doc_id)

    def should_keep(doc_id, key, seen_before) -> bool:
        if len(key) < rule.min_chars or len(doc_ids_by_key[key]) < rule.min_documents:
            return True
        owner_id = (max if rule.largest_id_keeps else min)(
            doc_ids_by_key[key] - {None}, default=None
        )
        return doc_id == owner_id and (rule.owner_keeps_repeats or not seen_before)

    result = []
    for doc_id, text in rows:
        keys = get_line_keys(text)
        keep_mask = [
            should_keep(doc_id, key, key in keys[:pos]) for pos, key in enumerate(keys)
        ]
        deduped_text = text and "\n".join(
            line for line, keep in zip(text.split("\n"), keep_mask) if keep
        )
        result.append((doc_id, deduped_text, len(keys), keep_mask.count(False)))
    return result


def corpus() -> list[tuple]:
    rng = random.Random(3)
    pool = [generate_text(seed, 5) for seed in range(150)] + [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ]
    pool += [
        generate_text(0, 5).upper(),
        f" \t{generate_text(0, 5)}\r",
        generate_text(50),
        generate_text(53),
    ] * 8
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 8))) for _ in range(90)]
    return [
        *edge_case_rows(),
        *zip(range(100, 190), texts),
        (-4, "\n".join([generate_text(0, 5)] * 300)),
    ]


@given(st.sets(st.integers(0, 700)))
def test_bitmaps_round_trip(dropped):
    assert unpack_bitmap(pack_bitmap(dropped), 800) == [
        n not in dropped for n in range(800)
    ]


def test_bitmap_compresses_long_runs():
    assert len(pack_bitmap(range(10_000, 20_000))) == 4


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(),
        LineDedupRule(min_documents=3, largest_id_keeps=True),
        LineDedupRule(min_chars=1, min_documents=1, owner_keeps_repeats=False),
    ],
)
def test_matches_brute_force(spark, rule):
    docs = documents(spark, corpus())
    assert_same_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs, rule)), brute_force(corpus(), rule)
    )


def test_matches_brute_force_when_bitmaps_exceed_broadcast_limit(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    docs = documents(spark, corpus())
    assert_same_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs)),
        brute_force(corpus(), LineDedupRule()),
    )


def test_skewed_line_is_spread_across_hash_ranges():
    rows = [
        {"doc_id": doc_id, "text_hash": 7, "text": generate_text(0)}
        for doc_id in range(1000)
    ]
    batch = pa.RecordBatch.from_pylist(rows + rows[:1] * 500)
    hashes = lines._extract_line_occurrences(batch, LineDedupRule(min_documents=3))[
        "hash"
    ].to_pylist()
    assert len(hashes) == 1000 and len(set(hashes)) == 998


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, -(1 << 63), 0, 1, 2]), st.text("abc", max_size=4)
        )
    ),
    st.builds(LineDedupRule, st.just(1), st.integers(1, 3), st.booleans()),
)
def test_batch_marks_line_dropped_in_all_but_its_first_documents(rows, rule):
    # Each letter represents one line.
    columns = [
        [d for d, _ in rows],
        [hash(t) for _, t in rows],
        ["\n".join(t) for _, t in rows],
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text_hash": pa.int64(), "text": pa.string()}
    )
    occurrences = lines._extract_line_occurrences(
        pa.record_batch(columns, schema), rule
    ).drop_columns("hash")

    def is_dropped(doc_id, letter) -> bool:
        doc_ids = {other_id for other_id, text in rows if letter in text} - {None}
        ranked_ids = [*sorted(doc_ids, reverse=rule.largest_id_keeps), None]
        return ranked_ids.index(doc_id) >= rule.min_documents

    expected = {
        (d, hash(t), pos, is_dropped(d, letter))
        for d, t in rows
        for pos, letter in enumerate(t)
    }
    assert Counter(zip(*occurrences.to_pydict().values())) == Counter(expected)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []
