import base64
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.llm.bpe import BytePairCodec, Vocabulary
from seatwise.llm.hashing import mix64
from seatwise.llm.perfect_hash import PerfectHash
from seatwise.llm.pretokens import STANDARD_PATTERN, PieceCache, split
from seatwise.llm.ragged import Ragged
from seatwise.llm.vocabulary import tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

EDGE_CASE_TEXT = st.text("ab sStlrevmd'' \n\t1٣.é  \u0085\x1c\x00漢🙂", max_size=14)
TEXTS = st.lists(
    EDGE_CASE_TEXT | st.text(st.characters(exclude_categories=["Cs", "Cn"])), min_size=1
)


def to_ragged(texts) -> Ragged:
    return Ragged.from_binary(pa.array(texts, pa.string()))


@cache
def library_encoding(pattern: str = STANDARD_PATTERN) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(RANKS_FILE)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary(Path(tokenizer_path(RANKS_FILE)).read_bytes())


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 60_000])
def test_hash_is_minimal_and_perfect(size):
    keys = mix64(np.arange(2 * size, dtype=np.uint64))
    table = PerfectHash(keys[:size])
    assert sorted(table.slots(keys[:size])) == list(range(size))
    assert set(table.slots(keys[size:])) <= set(range(size))


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_split_matches_regex_pattern(texts):
    pieces, text_offsets = split(to_ragged(texts))
    actual = [str(piece, "utf-8") for piece in pieces]
    for text, start, stop in zip(texts, text_offsets, text_offsets[1:]):
        assert actual[start:stop] == regex.findall(STANDARD_PATTERN, text)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_token_ids_match_tiktoken_and_round_trip(texts):
    token_ids = vocabulary().encode(to_ragged(texts))
    assert [row.tolist() for row in token_ids] == list(
        map(library_encoding().encode_ordinary, texts)
    )
    assert [str(row, "utf-8") for row in vocabulary().decode(token_ids)] == texts


def test_code_point_classes_match_tiktoken_across_unicode_versions():
    code_points = [
        code_point
        for code_point in range(0, 0x110000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert vocabulary().encode(to_ragged([text]))[
        0
    ].tolist() == library_encoding().encode(text)


def test_custom_pattern_matches_tiktoken():
    pattern = r"\p{N}{1,3}|\P{N}+"
    text = "call 1234567 now, it's late"
    token_ids = vocabulary().encode(to_ragged([text, ""]), pattern)
    assert [row.tolist() for row in token_ids] == [
        library_encoding(pattern).encode_ordinary(text),
        [],
    ]


def test_decode_rejects_unknown_token_id():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary().decode(Ragged.from_lengths(np.uint32([1, 60_000]), [2]))


def test_piece_cache_is_correct_after_exceeding_capacity():
    miss_counts = []

    def encode_as_bytes(pieces: Ragged) -> Ragged:
        miss_counts.append(len(pieces))
        return Ragged(pieces.values.astype(np.uint32), pieces.offsets)

    piece_cache = PieceCache(encode_as_bytes, capacity=64)
    for start in [0, 0, *range(10, 400, 10)]:
        words = [
            f"w{n}" + "\0" * (n % 3) + "long" * (n % 7)
            for n in range(start, start + 20)
        ] * 2
        assert [
            bytes(row.tolist()).decode() for row in piece_cache.encode(to_ragged(words))
        ] == words
    assert miss_counts[0] == 20 and miss_counts[1] < 20


def test_edge_case_rows_round_trip(spark):
    codec = BytePairCodec(spark, tokenizer_path(RANKS_FILE))
    encoded_df = codec.encode(documents(spark, edge_case_rows()), with_decoded=True)
    expected = []
    for doc_id, text in edge_case_rows():
        token_ids = np.array(library_encoding().encode_ordinary(text or ""), "<u4")
        expected.append(
            (doc_id, len(token_ids), token_ids.tobytes(), *[(text or "").encode()] * 2)
        )
    assert_same_rows(encoded_df.withColumn("again", codec.decode("ids")), expected)


def test_empty_table(spark):
    assert (
        BytePairCodec(spark, tokenizer_path(RANKS_FILE))
        .encode(documents(spark, []))
        .collect()
        == []
    )
