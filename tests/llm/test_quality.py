import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import queries
from seatwise.llm.ordinal import fit_cumulative_link
from seatwise.llm.quality import fit_quality_model, grade_documents
from seatwise.llm.ragged import Ragged
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def graded_text(seed: int) -> tuple[str, int]:
    """Return synthetic text and its grade, lowered one level each for all caps and a fake toxic word."""
    is_uppercase = seed % 3 == 0
    is_toxic = seed % 4 == 0
    text = generate_text(seed, 40 + seed % 200) + " grumblefiend" * is_toxic
    return text.upper() if is_uppercase else text, 5 - 2 * is_uppercase - 2 * is_toxic


def make_ratings_df(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, stars int")
    return with_clashing_columns(df).withColumn("grade", F.col("stars"))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, graded_text(n)[0]) for n in [*range(300), 7]] + [(None, "x")]
    )
    ratings = [(n, graded_text(n)[1]) for n in range(300)] + [
        (0, 5),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        docs, make_ratings_df(spark, ratings), max_examples=250, max_features=100
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0, 0.5]
    thresholds = [-1, 0.5, 2]
    features = rng.random((20_000, 4)) < 0.4
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    examples = Ragged.from_lengths(np.nonzero(features)[1], features.sum(axis=1))
    fitted_params = np.concatenate(
        fit_cumulative_link(examples, levels, 4, sparsity=0, steps=150)
    )
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.08)


def test_predicts_grades_of_unseen_documents(spark, model):
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    docs = documents(spark, [(n, graded_text(n)[0]) for n in range(1000, 1100)])
    for doc_id, expected_grade, tail_probability in grade_documents(
        docs, model, min_grade=3
    ).collect():
        assert expected_grade == pytest.approx(graded_text(doc_id)[1], abs=0.3)
        assert (tail_probability > 0.5) == (graded_text(doc_id)[1] >= 3)


def test_handles_edge_case_rows(spark, model):
    predictions = grade_documents(
        documents(spark, edge_case_rows()), model, 2, keep=["text"]
    ).collect()
    assert len(predictions) == len(edge_case_rows())
    for text, expected_grade, tail_probability in predictions:
        assert 1 <= expected_grade <= 5 and 0 <= tail_probability <= 1
        assert (text or "").strip() or (expected_grade, tail_probability) == (1, 0)


def test_handles_single_grade_no_ratings_and_no_documents(spark, model):
    docs = documents(spark, [(1, generate_text(1))])
    for ratings, expected in [([(1, 4)], (1, 4.0, 1.0)), ([], (1, None, None))]:
        fitted_model = fit_quality_model(docs, make_ratings_df(spark, ratings))
        assert grade_documents(docs, fitted_model, 2).collect() == [expected]
    assert grade_documents(documents(spark, []), model, 2).collect() == []


def test_drops_junk_and_toxic_and_keeps_clean_held_out_documents(spark, large_folder):
    docs = queries.read_corpus_table(spark, large_folder)
    labels = queries.read_corpus_table(spark, large_folder, "labels")
    labels = labels.withColumn("grade", F.col("quality") + 1 - F.col("toxic"))
    fitted_model = fit_quality_model(docs, labels.where(~queries.is_held_out()))
    predictions = grade_documents(docs, fitted_model, 2).join(
        labels.where(queries.is_held_out()), "doc_id"
    )
    predictions = predictions.toPandas().eval("kept = tail_probability >= 0.5")
    assert predictions.query("grade == 2").kept.mean() > 0.98
    assert predictions.query("quality == 0").kept.mean() < 0.03
    assert predictions.query("toxic == 1").kept.mean() < 0.08
