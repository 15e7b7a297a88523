"""Predefined corpus queries. Each takes a SparkSession and an input folder and returns a DataFrame.

Tokenizer files are loaded from the folder specified by ``TOKENIZER_DIR``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import (
    jaccard,
    language,
    lines,
    minhash,
    mixing,
    neighbours,
    quality,
    token_files,
)
from seatwise.llm.bpe import BytePairCodec
from seatwise.llm.token_counts import count_tokens
from seatwise.llm.vocabulary import tokenizer_path
from seatwise.sources.scratch import new_scratch_folder
from seatwise.sources.tables import table_path

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
# A labelled document scores one point for writing quality and one for being non-toxic.
TOP_GRADE = 2

# Lines of 20+ characters that occur in 3+ documents are kept only in the one with the largest id.
BOILERPLATE_RULE = lines.LineDedupRule(
    min_chars=20, min_documents=3, largest_id_keeps=True
)


def get_reference_sql(query: str) -> str:
    """Return DuckDB reference SQL for ``jaccard_groups``, ``line_dedup`` or ``nearest_vectors``."""
    return (resources.files(__package__) / f"{query}.sql").read_text(encoding="utf-8")


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from an input folder."""
    return spark.read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Return a boolean column marking the 20% of documents held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    Reuse the same ``cache`` folder to encode only new texts. Defaults to an empty cache.
    """
    tokenizer = tokenizer_path("piece_bpe_32k.model")
    cache = cache or new_scratch_folder(spark, "counts")
    counts = count_tokens(read_corpus_table(spark, folder), tokenizer, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, folder)
    model = language.fit_language_model(docs.where(~is_held_out()))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.85 on 4-word shingles."""
    groups = jaccard.jaccard_join(
        read_corpus_table(spark, folder), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents with MinHash, at 0.8 similarity on 5-word shingles."""
    return minhash.near_duplicates(read_corpus_table(spark, folder)).drop("n_rows")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = codec.encode(read_corpus_table(spark, folder), with_decoded=True)
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and copy count in a mix that upsamples small groups.

    The mix targets the size of the original corpus. Documents are grouped by source and by domain,
    which here is the language predicted by a classifier trained on the labelled documents.
    """
    docs = read_corpus_table(spark, folder)
    classifier = mixing.fit_domain_classifier(
        docs.select("text", F.col("lang").alias("domain"))
    )
    return mixing.mix_to_targets(docs, classifier).documents.drop("row_key")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, with a ``keep`` flag set if P(top grade) >= 0.5."""
    docs = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    ratings = labels.select(
        "doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade")
    )
    graded = quality.grade_documents(
        docs, quality.fit_quality_model(docs, ratings), TOP_GRADE
    )
    # With no ratings there is no basis for filtering, so keep every document.
    return graded.withColumn(
        "keep", F.coalesce(F.col("tail_probability") >= 0.5, F.lit(True))
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of each embedding whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document, and hash the remaining text."""
    docs = read_corpus_table(spark, folder)
    cleaned = lines.apply_bitmaps(
        docs, lines.build_keep_bitmaps(docs, BOILERPLATE_RULE)
    )
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


def token_file_index(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    target = target or new_scratch_folder(spark, "tokens")
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    docs = read_corpus_table(spark, folder)
    token_files.write_token_files(docs, target, tokenizer, END_OF_DOCUMENT_ID)
    tokenized_docs = token_files.read_token_files(spark, target)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
