import shutil

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatwise.llm.token_counts import count_tokens
from seatwise.llm.vocabulary import tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def reference_token_counts(tokenizer_name: str, rows) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    if tokenizer_name.endswith(".model"):
        encodings = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(tokenizer_name)
        ).encode(texts)
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(rows, texts, encodings)
    ]


def count(spark, rows, cache_dir, tokenizer_name=PIECES, **options):
    return count_tokens(
        documents(spark, rows),
        tokenizer_path(tokenizer_name),
        str(cache_dir),
        **options,
    )


@pytest.mark.parametrize("name", [PIECES, BYTES, "word_bpe_49k.json"])
def test_edge_case_counts_match_reference_tokenizer(spark, tmp_path, name):
    assert_same_rows(
        count(spark, edge_case_rows(), tmp_path, name),
        reference_token_counts(name, edge_case_rows()),
    )


def test_only_distinct_misses_are_added_to_the_cache(spark, tmp_path):
    first, second = (
        [(n, generate_text(n % n_distinct)) for n in range(60)] for n_distinct in (5, 8)
    )
    for rows, expected_cache_size in [(first, 5), (second, 8), (second, 8)]:
        assert_same_rows(
            count(spark, rows, tmp_path), reference_token_counts(PIECES, rows)
        )
        assert spark.read.parquet(str(tmp_path)).count() == expected_cache_size


def test_cached_counts_are_reused_only_for_same_tokenizer(spark, tmp_path):
    rows = [(1, generate_text(1))]
    count(spark, rows, tmp_path / "true")
    fake_cache_df = spark.read.parquet(str(tmp_path / "true")).withColumn(
        "n_tokens", F.lit(1 << 40)
    )
    fake_cache_df.write.partitionBy("tokenizer").parquet(str(tmp_path / "forged"))
    assert count(spark, rows, tmp_path / "forged").first().n_tokens == 1 << 40
    assert_same_rows(
        count(spark, rows, tmp_path / "forged", BYTES),
        reference_token_counts(BYTES, rows),
    )


def test_duplicate_cache_entries_are_counted_once(spark, tmp_path):
    rows = [(n, generate_text(n)) for n in range(5)]
    count(spark, rows, tmp_path)
    for file in list(tmp_path.rglob("*.parquet")):
        shutil.copy(file, file.with_name(f"again-{file.name}"))
    assert_same_rows(count(spark, rows, tmp_path), reference_token_counts(PIECES, rows))


def test_normalised_texts_share_a_cache_entry(spark, tmp_path):
    actual = count(
        spark, [(1, "same text"), (2, "  same text ")], tmp_path, normalise=F.trim
    )
    assert_same_rows(actual, [(1, 9, 2), (2, 12, 2)])
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_table(spark, tmp_path):
    assert count(spark, [], tmp_path).collect() == []
