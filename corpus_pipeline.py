"""Convert raw documents to token ids for training, in five stages.

Each stage takes a session, the previous stage's output, and the input folder. Its result is
checkpointed as Parquet and read back, so a failure never recomputes a completed stage.
All stages but the last return the columns of ``documents`` and drop any others. Texts are
never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import jaccard, language, lines, mixing
from seatwise.llm.bpe import BytePairCodec
from seatwise.llm.queries import BOILERPLATE_RULE, read_corpus_table
from seatwise.llm.vocabulary import tokenizer_path
from seatwise.session import build_session
from seatwise.sources.scratch import new_scratch_folder
from seatwise.sources.store import Release, Table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and impute a null ``lang``.

    The model is trained on the documents that have a ``lang`` label. If there are none, only
    documents with no letters are dropped.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    scored = language.identify_language(docs, model, keep=DOCUMENT_COLUMNS)
    accepted = scored.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, update ``n_chars``, and drop documents that become blank."""
    cleaned = lines.apply_bitmaps(
        docs, lines.build_keep_bitmaps(docs, BOILERPLATE_RULE), DOCUMENT_COLUMNS
    )
    retained = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return retained.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each group of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over 5-word shingles.
    Those with no words or a null id are not grouped and are always kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    groups = jaccard.jaccard_join(docs, width=5, threshold=0.8, count_links=False)
    return jaccard.deduplicate_by_group(docs, groups)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources and languages just enough to meet their target weights.

    Nothing is upsampled. A null source is treated as a separate source, and duplicate rows are
    kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    classifier = mixing.fit_domain_classifier(
        docs.select("text", F.col("lang").alias("domain"))
    )
    mix = mixing.mix_to_targets(docs, classifier, mixing.MixtureConfig(max_rate=1.0))
    return mixing.resample(docs, mix)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as token ``ids`` and check the round trip. Null text is treated as empty."""
    codec = BytePairCodec(spark, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    tokenized = codec.encode(docs, keep=DOCUMENT_COLUMNS, with_decoded=True)
    round_trip_ok = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokenized.withColumn("round_trip", round_trip_ok).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", balance_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the folder's ``documents`` table and return the final result.

    Each stage writes under ``target``, by default a new folder under ``spark.checkpoint.dir``.
    Rerunning with the same ``target`` resumes after the last completed stage.
    """
    release = Release(spark, target or new_scratch_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if name not in release:
            release.write(Table(name).replace(stage(spark, docs, sf_dir))).publish()
        docs = release.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder with documents.parquet")
    parser.add_argument(
        "target", help="folder in which each stage's result is published"
    )
    options = parser.parse_args()
    encoded = run(build_session(), options.input, options.target)
    encoded.groupBy("lang").agg(
        F.count("*").alias("documents"), F.sum("n_tokens")
    ).show()
