import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatwise.llm.range_coder import MAX_ID, CorruptBlock, decode_block, encode_block
from seatwise.llm.token_files import LibraryEncoder, read_token_files, write_token_files
from seatwise.llm.vocabulary import tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.llm.test_bpe import TEXTS, to_ragged

BYTE_BPE_FILE = "byte_bpe_50k.json"


@cache
def encoders(name: str) -> tuple[LibraryEncoder, Tokenizer]:
    path = tokenizer_path(name)
    return LibraryEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


def get_encoded_bits_per_id(ids) -> float:
    block = encode_block(np.uint32(ids))
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, MAX_ID) | st.integers(0, 3), min_size=1), st.integers(1, 40)
)
def test_blocks_round_trip(ids, repeats):
    get_encoded_bits_per_id(ids * repeats)


def test_compression_of_largest_and_smallest_alphabets():
    assert (
        get_encoded_bits_per_id(np.random.default_rng(0).permutation(MAX_ID + 1)) < 21
    )
    assert get_encoded_bits_per_id([7] * 1_500_000) < 0.4


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    assert get_encoded_bits_per_id(rng.geometric(0.5, 300_000)) < 2.6
    assert get_encoded_bits_per_id(np.tile(rng.permutation(3000), 100)) < 1
    # Each id has about ten possible successors, but an order-2 context usually determines the next id.
    assert get_encoded_bits_per_id(np.tile(rng.integers(0, 300, 3000), 100)) < 2


def test_detects_corrupt_blocks():
    block = encode_block(np.arange(500, dtype=np.uint32))
    # These blocks are deliberately corrupted for the test.
    for offset in range(0, len(block), 37):
        with pytest.raises(CorruptBlock):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    body = block[4:24] + bytes(4) + block[28:]
    with pytest.raises(CorruptBlock, match="decoded ids"):
        decode_block(zlib.crc32(body).to_bytes(4, "little") + body)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_piecewise_encoding_matches_reference_tokenizer(texts):
    encoder, reference = encoders(BYTE_BPE_FILE)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in encoder.encode(to_ragged(texts))] == expected


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_on_a_cluster, tmp_path, name
):
    rows = [*((900 - n, generate_text(n)) for n in range(80)), *edge_case_rows()]
    folder = str(tmp_path / "ids")
    write_token_files(
        documents(spark, rows), folder, tokenizer_path(name), 2, block_bytes=2000
    )
    actual = read_token_files(spark, folder).orderBy("start").collect()

    reference = encoders(name)[1]
    expected = [
        (d, [*reference.encode(t or "", add_special_tokens=False).ids, 2])
        for d, t in rows
    ]
    assert_same_rows(
        [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in actual], expected
    )
    assert [r.doc_id for r in actual] == [
        None,
        None,
        *sorted(d for d, _ in rows if d is not None),
    ]
    assert [r.start for r in actual] == [
        0,
        *np.cumsum([r.n_tokens for r in actual[:-1]]),
    ]


def test_reading_corrupt_file_fails(spark, tmp_path):
    valid_path = str(tmp_path / "sound")
    corrupt_path = str(tmp_path / "damaged")
    write_token_files(
        documents(spark, [(1, generate_text(1))]),
        valid_path,
        tokenizer_path(BYTE_BPE_FILE),
        2,
    )
    # The block is deliberately truncated for the test.
    blocks = spark.read.parquet(valid_path)
    blocks.withColumn("block", F.substring("block", 1, 90)).write.parquet(corrupt_path)
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_token_files(spark, corrupt_path).collect()


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "ids"), tokenizer_path(BYTE_BPE_FILE), 2
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
