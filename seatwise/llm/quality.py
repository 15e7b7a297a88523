"""Grade documents by ordinal regression on hashed text features.

Uses a cumulative-link model: P(grade >= g) = logistic(dot(w, x) - threshold[g]), with one weight
vector shared by all grades and increasing thresholds. It predicts each document's expected grade
and its probability of meeting the minimum grade required for selection.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.frames import first_row_per_key
from seatwise.llm.hashing import GOLDEN_RATIO_64, is_space, mix64, hash_byte_runs
from seatwise.llm.ordinal import fit_cumulative_link, tail_probabilities
from seatwise.llm.ragged import Ragged, run_offsets
from seatwise.llm.tasks import (
    doc_id,
    join_text_metadata,
    map_batches,
    map_texts,
    checkpoint_to_storage,
)

FEATURE_BITS = 22

# Word prefixes of these byte lengths are also hashed, to approximate stemming.
_STEM_BYTES = 4, 6, 8
# (min count, salt): a feature that occurs this often in a text also sets ``bucket ^ salt``.
_REPEATS = (2, 0x13C6EE), (4, 0x278DDC)
# Each text ratio (uppercase, digits, symbols, repeated words) sets one feature per edge it exceeds.
_SHARE_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9])


@dataclass(frozen=True)
class QualityModel:
    """Grades in ascending order, thresholds between adjacent grades, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def extract_text_features(texts: Ragged) -> Ragged:
    """Return each text's sorted hash buckets for words, stems, symbol runs and binned ratios.

    Features are binary and not normalised, so a single bad word still counts in a long text.
    """
    data = texts.values
    is_upper, is_lower, is_digit = (
        (data >= lo) & (data <= hi) for lo, hi in (b"AZ", b"az", b"09")
    )
    is_letter = is_upper | is_lower | (data >= 0x80)
    is_symbol = ~(is_letter | is_digit | is_space(data))
    words = hash_byte_runs(texts, is_letter)
    feature_groups = [words, hash_byte_runs(texts, is_symbol)]
    feature_groups += [
        hash_byte_runs(texts, is_letter, max_bytes) for max_bytes in _STEM_BYTES
    ]

    masks = is_upper, is_digit, is_symbol
    ratios = [
        Ragged(mask, texts.offsets).sums() / texts.lengths.clip(1) for mask in masks
    ]
    ratios.append(1 - words.distinct().lengths / words.lengths.clip(1))
    exceeded = (np.column_stack(ratios)[:, :, None] > _SHARE_BIN_EDGES).reshape(
        len(texts), -1
    )
    bin_hashes = mix64(
        (np.nonzero(exceeded)[1].astype(np.uint64) + 1) * GOLDEN_RATIO_64
    )
    feature_groups.append(Ragged.from_lengths(bin_hashes, exceeded.sum(axis=1)))

    keys = [
        group.owners << FEATURE_BITS
        | (group.values >> 64 - FEATURE_BITS).view(np.int64)
        for group in feature_groups
    ]
    keys = np.sort(np.concatenate(keys))
    repeat_keys = [
        keys[n - 1 :][keys[n - 1 :] == keys[: 1 - n]] ^ salt for n, salt in _REPEATS
    ]
    keys = np.sort(np.concatenate([keys, *repeat_keys]))
    keys = keys[run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return Ragged((keys & (1 << FEATURE_BITS) - 1).astype(np.int32), offsets)


def _index_known_features(features: Ragged, vocabulary: np.ndarray) -> Ragged:
    """Map each row's features to their indices in ``vocabulary``, dropping unknown features."""
    indices = (
        pc.index_in(features.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    return Ragged(indices, features.offsets).where(indices >= 0)


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose presence is associated with the most significant grade difference.

    With so many features, some differ by chance. To correct for multiple comparisons, the squared
    z-score must exceed a threshold that grows with the sample size, as the feature count does.
    """
    moments = F.zeroifnull(F.avg("grade")), F.zeroifnull(F.var_pop("grade"))
    n_examples, mean, variance = examples.agg(F.count("*"), *moments).first()
    stats = examples.select(F.explode("features").alias("feature"), "grade").groupBy(
        "feature"
    )
    stats = stats.agg(F.count("*").alias("n"), F.sum("grade").alias("total")).where(
        "n > 1"
    )
    n = F.col("n")
    z_squared = F.round(
        (F.col("total") - n * mean) ** 2 / (n * (1 - n / (n_examples + 1))), 9
    )
    significant = stats.where(z_squared > 3 * math.log1p(n_examples) * variance)
    top_features = significant.orderBy(z_squared.desc(), "feature").limit(max_features)
    return np.sort(np.int32([row.feature for row in top_features.collect()]))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 1024,
    sparsity: float = 0.5,
) -> QualityModel:
    """Train a quality model on ``ratings``, which has a ``doc_id`` and an integer ``grade``.

    Uses at most ``max_examples`` ratings, sampled by id hash, and the ``max_features`` most
    significant features. One bit per example and feature is collected to the driver. Ratings with
    a null value or no matching document are ignored. If a document has multiple ratings, the
    lowest is used.
    """
    labels = ratings.select(doc_id(), "grade").dropna().groupBy("doc_id")
    labels = labels.agg(F.min("grade").cast("bigint").alias("grade"))
    matched_labels = labels.join(docs.select(doc_id()).distinct(), "doc_id")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = join_text_metadata(
        docs.select(doc_id(), "text"), sample, ["doc_id"], "inner"
    )
    examples = map_texts(
        texts,
        lambda chunk: [extract_text_features(chunk).to_lists()],
        "features array<int>",
        labels.columns,
    )
    examples = checkpoint_to_storage(
        first_row_per_key(examples, ["doc_id"], F.hash("features")), "rated-features"
    )
    features = _select_top_features(examples, max_features)

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_indices = _index_known_features(
                Ragged.from_lists(batch["features"]), features
            )
            bits = np.zeros((len(feature_indices), max_features), bool)
            bits[feature_indices.owners, feature_indices.values] = True
            packed = pa.array(map(bytes, np.packbits(bits, axis=1)), pa.binary())
            yield batch.set_column(2, "features", packed)

    rows = map_batches(
        examples, pack_features, "doc_id bigint, grade bigint, features binary"
    )
    rows = rows.toArrow().sort_by("doc_id")
    packed = Ragged.from_binary(rows["features"]).values.reshape(
        -1, (max_features + 7) // 8
    )
    bits = np.unpackbits(packed, axis=1)
    grades, levels = np.unique(rows["grade"].to_numpy(), return_inverse=True)
    feature_indices = Ragged.from_lengths(np.nonzero(bits)[1], bits.sum(axis=1))
    weights, thresholds = fit_cumulative_link(
        feature_indices, levels, len(features), sparsity
    )
    return QualityModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``expected_grade`` and ``tail_probability`` for each row.

    ``tail_probability`` is P(grade >= ``min_grade``). Null, empty or blank texts get the lowest
    grade with probability 1. Both columns are null if the model was trained on no ratings. Rows are
    scored independently, so null or duplicate ids are allowed.
    """

    def predict(texts: Ragged) -> list:
        if not len(model.grades):
            return [pa.nulls(len(texts), pa.float64())] * 2
        feature_indices = _index_known_features(
            extract_text_features(texts), model.features
        )
        scores = Ragged(
            model.weights[feature_indices.values], feature_indices.offsets
        ).sums(np.float64)
        scores[Ragged(~is_space(texts.values), texts.offsets).sums() == 0] = -1e9
        tail_probs = tail_probabilities(scores, model.thresholds)
        grade_probs = -np.diff(tail_probs, append=0)
        return [
            grade_probs @ model.grades,
            (tail_probs * (model.grades >= min_grade)).max(axis=1),
        ]

    return map_texts(
        docs, predict, "expected_grade double, tail_probability double", keep
    )
