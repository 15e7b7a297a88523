"""Test the built-in queries on the sample corpus against reference SQL, tokenizer libraries and labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from seatwise.llm import queries
from seatwise.llm.vocabulary import tokenizer_path
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.test_bpe import library_encoding


@pytest.fixture(scope="module")
def corpus(sample_folder):
    return (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.mark.parametrize("name", ["jaccard_groups", "line_dedup", "nearest_vectors"])
def test_query_matches_reference_sql(spark, sample_folder, name):
    result = getattr(queries, name)(spark, sample_folder)
    assert_matches_sql(result, queries.get_reference_sql(name), sample_folder)


def test_token_counts(spark, sample_folder, corpus):
    model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    counts = [len(model.encode(doc["text"])) for doc in corpus]
    expected = [
        (d["doc_id"], len(d["text"].encode()), n, n > 4096)
        for d, n in zip(corpus, counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample_folder), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_folder, corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus}
    rows = queries.language_id(spark, sample_folder).collect()
    assert len(rows) == len(corpus)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_bpe_round_trip(spark, sample_folder, corpus):
    encoding, expected = library_encoding(), []
    for doc in corpus:
        ids = np.array(encoding.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, sample_folder), expected)


def test_token_file_index(spark, sample_folder, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = []
    offset = 0
    for doc in corpus:
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_file_index(spark, sample_folder), expected)


def test_source_mix_rebalances_languages_and_preserves_total_tokens(
    spark, sample_folder, corpus
):
    mix = queries.source_mix(spark, sample_folder).toPandas().sort_values("doc_id")
    mix["lang"], mix["drawn"] = [doc["lang"] for doc in corpus], mix.n_tokens * mix.rate
    before, after = (mix.groupby("lang")[name].sum() for name in ("n_tokens", "drawn"))
    assert after.sum() == pytest.approx(before.sum(), rel=0.01)
    assert list(after / after.sum()) == pytest.approx(
        before**0.7 / sum(before**0.7), abs=0.01
    )


def test_quality_grades_keep_documents_labelled_clean(spark, sample_folder):
    labels = queries.read_corpus_table(spark, sample_folder, "labels")
    rows = queries.quality_grades(spark, sample_folder).join(labels, "doc_id").collect()
    assert (
        np.mean([row.keep == (row.quality == 1 and row.toxic == 0) for row in rows])
        > 0.97
    )
