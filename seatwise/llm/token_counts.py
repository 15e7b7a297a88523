"""Count tokens once per distinct text and tokenizer version, and cache the counts.

The cache is a Parquet directory partitioned by tokenizer version. It is append-only and its counts
are deterministic, so interrupted, repeated and concurrent runs cannot corrupt it.
"""

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.ragged import Ragged
from seatwise.llm.tasks import (
    CHUNK_BYTES,
    digest,
    doc_id,
    join_text_metadata,
    map_batches,
    checkpoint_to_storage,
    text_or_empty,
)
from seatwise.llm.vocabulary import TokenizerFile
from seatwise.sources.files import Files

_CACHE_COLUMNS = "digest binary, n_tokens bigint"

TokenCounter = Callable[[list[str]], list[int]]


def _sentencepiece_counter(content: bytes) -> TokenCounter:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]


def _tokenizers_counter(content: bytes) -> TokenCounter:
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [
        len(model.encode(text, add_special_tokens=False)) for text in texts
    ]


_TOKENIZER_BACKENDS = {
    ".model": (sentencepiece, _sentencepiece_counter),
    ".json": (tokenizers, _tokenizers_counter),
}


def _encode(
    texts: DataFrame,
    tokenizer_file: TokenizerFile,
    make_counter: Callable[[bytes], TokenCounter],
) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = batch.take(
                pc.index_in(pc.unique(batch["digest"]), batch["digest"])
            )
            counts = []
            for chunk in Ragged.from_binary(distinct["text"]).chunks(CHUNK_BYTES):
                counts += tokenizer_file.load(make_counter)(
                    [str(text, "utf-8", "replace") for text in chunk]
                )
            yield pa.record_batch(
                [distinct["digest"], np.int64(counts)], ["digest", "n_tokens"]
            )

    return map_batches(
        texts.select("digest", "text"), count_batch_tokens, _CACHE_COLUMNS
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, excluding BOS, EOS and padding.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. Only
    distinct texts missing from ``cache_dir`` for this file and library version are encoded; their
    counts are appended to the cache before this function returns.

    Texts are normalised before they are looked up and counted. By default that only replaces null
    with an empty string (zero tokens), since any other change could alter a count. ``normalise``
    adds a custom step, such as trimming. ``n_bytes`` is always the size of the original text. Rows
    with null or duplicate ids are counted like any other.
    """
    spark = docs.sparkSession
    suffix = Path(tokenizer_path).suffix
    if suffix not in _TOKENIZER_BACKENDS:
        raise ValueError(f"{tokenizer_path} is neither a .model nor a .json file")
    backend, make_counter = _TOKENIZER_BACKENDS[suffix]
    tokenizer_file = TokenizerFile(spark, tokenizer_path)
    version = hashlib.sha256(
        f"{backend.__name__} {backend.__version__} {tokenizer_file.digest}".encode()
    )
    partition_dir = f"{cache_dir.rstrip('/')}/tokenizer={version.hexdigest()}"
    cache_reader = spark.read.schema(_CACHE_COLUMNS)

    normalised_text = (
        F.coalesce(normalise(text_or_empty()), F.lit(""))
        if normalise
        else text_or_empty()
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    # Among duplicate texts, encode the one with the lowest salt (the "lot" column). Adding the salt
    # to the join key prevents a heavily duplicated text from skewing one partition.
    salt = F.xxhash64("doc_id").alias("lot")
    texts = docs.select(
        doc_id(), n_bytes, digest(normalised_text), salt, normalised_text.alias("text")
    )
    doc_digests = checkpoint_to_storage(texts.drop("text"), "text-digests")

    cache_misses = doc_digests.groupBy("digest").agg(F.min("lot").alias("lot"))
    if Files(spark).names_in(partition_dir):
        cache_misses = cache_misses.join(
            cache_reader.parquet(partition_dir), "digest", "left_anti"
        )
    uncached_texts = join_text_metadata(
        texts, cache_misses, ["digest", "lot"], "left_semi"
    )
    _encode(uncached_texts, tokenizer_file, make_counter).write.mode("append").parquet(
        partition_dir
    )

    matched_counts = cache_reader.parquet(partition_dir).join(
        doc_digests.select("digest").distinct(), "digest", "left_semi"
    )
    counts = checkpoint_to_storage(
        matched_counts.dropDuplicates(["digest"]), "token-counts"
    )
    return doc_digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
