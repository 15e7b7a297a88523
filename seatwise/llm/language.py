"""Identify languages with multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.frames import MAX_BROADCAST_BYTES
from seatwise.llm.ragged import Ragged
from seatwise.llm.tasks import CHUNK_BYTES, map_batches, map_texts

UNDETERMINED = "und"

# Characters processed per window, which bounds n-gram memory regardless of text length.
_WINDOW = 1 << 15
_LETTER = regex.compile(r"\p{L}")
# 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of length 1 to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def of(self, texts: Sequence[str]) -> Iterator[Ragged]:
        """Yield bounded-size sparse matrices that together list each text's n-gram buckets."""
        padded = [f" {text.lower()}{' ' * self.longest}" for text in texts]
        offsets = np.cumsum([0, *map(len, padded)])
        chars = np.frombuffer(
            ("".join(padded) + " " * self.longest).encode("utf-32-le"), "<u4"
        )
        # N-grams that start in the padding would overlap the next text, so they go to bucket 0,
        # which has zero weight.
        padding = (offsets[1:, None] - np.arange(1, self.longest + 1)).ravel()
        for start in range(0, offsets[-1], _WINDOW):
            size = min(_WINDOW, offsets[-1] - start)
            hashes = np.zeros(size, np.uint32)
            buckets = np.empty((size, self.longest), np.intp)
            for shift in range(self.longest):
                hashes = (
                    hashes + chars[start + shift : start + shift + size]
                ) * _HASH_MULTIPLIER
                buckets[:, shift] = hashes >> (32 - self.bits)
            buckets[padding[(padding >= start) & (padding < start + size)] - start] = 0
            yield Ragged(
                buckets.ravel(), (offsets - start).clip(0, size) * self.longest
            )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and n-gram bucket log probabilities per language."""

    languages: tuple[str, ...]
    ngrams: NGrams
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language for each text, and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for features in self.ngrams.of(texts):
            for total, weights in zip(log_likelihoods, self.log_probabilities):
                total += Ragged(weights.take(features.values), features.offsets).sums(
                    np.float32
                )
        # Each character appears in n-grams of every length, so rescale to count it once and keep
        # the posterior from being overconfident.
        logits = log_likelihoods.T / self.ngrams.longest + self.log_priors
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = np.array([_LETTER.search(text) is not None for text in texts])
        labels = np.array(self.languages, object)[logits.argmax(axis=1)]
        return np.where(has_letter, labels, UNDETERMINED).tolist(), scores * has_letter


def _decode_texts(texts: Ragged) -> list[str]:
    return [str(text, "utf-8", "replace") for text in texts]


def _count_ngrams(
    examples: DataFrame, languages: Sequence[str], ngrams: NGrams
) -> np.ndarray:
    """Count n-grams by language, pre-aggregating per task so a dominant language causes no skew."""
    shape = len(languages), 1 << ngrams.bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                lang_counts = counts[languages.index(language.as_py())]
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in Ragged.from_binary(texts).chunks(CHUNK_BYTES):
                    for features in ngrams.of(_decode_texts(chunk)):
                        lang_counts += np.bincount(
                            features.values, minlength=len(lang_counts)
                        )
        indices = np.flatnonzero(counts)
        yield pa.record_batch([indices, counts.ravel()[indices]], ["cell", "n"])

    partial_counts = map_batches(examples, count_partition, "cell bigint, n bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_language_model(
    docs: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.01
) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null ``text`` and ``lang``.

    ``smoothing`` is the fraction of each language's probability mass that is spread uniformly over
    all buckets, so an unseen n-gram favours no language. Raises ``ValueError`` if the model is too
    large to broadcast: the default bucket count allows 256 languages.
    """
    examples = docs.select("lang", "text").dropna()
    max_langs = MAX_BROADCAST_BYTES // (4 << ngrams.bits)
    class_sizes = dict(
        examples.groupBy("lang").count().orderBy("lang").limit(max_langs + 1).collect()
    )
    if len(class_sizes) > max_langs:
        raise ValueError(
            f"more than {max_langs} languages need fewer than {ngrams.bits} hash bits"
        )

    counts = _count_ngrams(examples, tuple(class_sizes), ngrams)
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    weights = np.log((1 - smoothing) * frequencies + smoothing / counts.shape[1])
    # Only differences between languages matter, and smaller values accumulate less rounding error.
    weights -= weights.max(axis=0, initial=-np.inf)
    weights[:, 0] = 0
    n_docs = np.array(list(class_sizes.values()), float)
    return LanguageModel(
        tuple(class_sizes),
        ngrams,
        np.log(n_docs / n_docs.sum()),
        weights.astype(np.float32),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and its probability ``score`` for each row.

    A prediction depends only on the row's text. A text that is null or has no letters gets ``und``
    with score 0, as does every text if the model had no training data. Ties go to the language
    that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Ragged) -> tuple[list[str], np.ndarray]:
        return broadcast_model.value.predict(_decode_texts(texts))

    return map_texts(docs, predict, "lang_pred string, score double", keep)
