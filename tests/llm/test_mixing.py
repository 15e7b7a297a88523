import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm.mixing import (
    MixtureConfig,
    predict_domain_posteriors,
    fit_domain_classifier,
    mix_to_targets,
    resample,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text

# One language and one source each cover about two thirds of the rows. Every tenth text has no known domain.
ROWS = [
    (
        n,
        (
            generate_text(n, 20 + n % 30, "aa" if n % 3 else "bb")
            if n % 10
            else "unknown " * 30
        ),
        "aa" if n % 3 else "bb",
        ["web", "web", "web", "web", "web", "books", None][n % 7],
    )
    for n in range(900)
]


def make_labelled_df(spark, rows):
    return documents(spark, rows).withColumn("domain", F.col("lang"))


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "aa", "aa", "bb"] * 30)
    ]
    return fit_domain_classifier(
        make_labelled_df(spark, [*rows, (0, None, "cc"), (0, "x", None)]), 40
    )


def test_posteriors_are_confident_for_known_words_and_fall_back_to_priors(
    spark, classifier
):
    docs = documents(
        spark, [(1, generate_text(999, 9, "bb")), (2, " unknown\nwords  "), (3, None)]
    )
    scored = predict_domain_posteriors(docs, classifier)
    actual = sorted(
        (row.row_key.doc_id, row.n_tokens, *row.posteriors) for row in scored.collect()
    )
    assert np.allclose(actual, [(1, 9, 0, 1), (2, 2, 0.75, 0.25), (3, 0, 0.75, 0.25)])


def test_expected_and_sampled_tokens_match_targets(spark, classifier):
    docs = documents(spark, ROWS)
    config = MixtureConfig(
        {"aa": 1, "bb": 1}, {"web": 2, "books": 1, None: 1}, total_tokens=20_000
    )
    mix = mix_to_targets(docs, classifier, config)
    pdf = mix.documents.toPandas()
    bb_posteriors = np.array([posteriors["bb"] for posteriors in pdf.posteriors])
    for tokens, tolerance in [
        (pdf.n_tokens * pdf.rate, 0.01),
        (pdf.n_tokens * pdf.copies, 0.12),
    ]:
        totals = [
            tokens.sum(),
            tokens @ bb_posteriors,
            tokens[pdf.source == "web"].sum(),
        ]
        totals.append(tokens[pdf.source.isna()].sum())
        assert totals == pytest.approx([20_000, 10_000, 10_000, 5000], rel=tolerance)
    groups = mix.groups.collect()
    assert len(groups) == 5
    assert all(
        g["expected_tokens"] == pytest.approx(g["target_tokens"], 0.01) for g in groups
    )

    copy_counts = resample(docs, mix).groupBy("doc_id").count()
    assert_same_rows(
        copy_counts, mix.documents.select("doc_id", "copies").where("copies > 0")
    )


def test_rates_stay_in_bounds_when_targets_are_infeasible(spark, classifier):
    config = MixtureConfig(
        None, {"books": 1}, max_rate=1.5, total_tokens=9000, max_steps=12
    )
    pdf = mix_to_targets(
        documents(spark, ROWS), classifier, config
    ).documents.toPandas()
    assert set(pdf[pdf.source == "books"].rate) == {1.5}
    assert pdf[pdf.source != "books"].rate.between(0, 0.2).all()


def test_fit_converges_to_exact_targets(spark, classifier):
    mix = mix_to_targets(
        documents(spark, ROWS), classifier, MixtureConfig(tolerance=0, max_steps=30)
    )
    groups = mix.groups.toPandas()
    assert list(groups.expected_tokens) == pytest.approx(
        list(groups.target_tokens), rel=1e-9
    )


def test_assigns_rate_to_every_edge_case_row(spark, classifier):
    docs = documents(spark, edge_case_rows())
    mix = mix_to_targets(docs, classifier, MixtureConfig(exponent=1))
    assert mix.documents.where("doc_id = 50").first().n_tokens == 2 * 60
    assert_same_rows(resample(docs, mix), docs)


def test_mixes_only_by_source_without_labels(spark):
    empty_classifier = fit_domain_classifier(make_labelled_df(spark, []))
    mix = mix_to_targets(
        documents(spark, ROWS), empty_classifier, MixtureConfig(exponent=0)
    )
    expected_tokens = [group["expected_tokens"] for group in mix.groups.collect()]
    assert expected_tokens == pytest.approx([np.mean(expected_tokens)] * 3, rel=0.01)


def test_tiny_source_is_fully_retained_and_does_not_shrink_mix(spark, classifier):
    def run_mix(rows):
        mix = mix_to_targets(
            documents(spark, rows), classifier, MixtureConfig(max_rate=1.0)
        )
        return mix.documents.toPandas().set_index("doc_id")

    baseline = run_mix(ROWS)
    with_tiny_source = run_mix([*ROWS, (-1, generate_text(1, 1), "aa", "stray")])
    assert with_tiny_source.n_tokens @ with_tiny_source.rate == pytest.approx(
        baseline.n_tokens @ baseline.rate, 0.01
    )
    assert with_tiny_source.rate[-1] == 1


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_handles_skewed_high_cardinality_sources(
    spark, classifier, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("seatwise.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs = spark.range(18_000).select("id", F.lit(generate_text(1, 5)), source)
    mix = mix_to_targets(docs.toDF("doc_id", "text", "source"), classifier)
    pdf = mix.documents.toPandas()
    expected = (
        18_000 / (12_000 + 6000**0.7) * np.where(pdf.source == "hot", 6000**-0.3, 1)
    )
    assert sorted(pdf.doc_id) == list(range(18_000))
    assert np.allclose(pdf.rate, expected, atol=0.003)


def test_small_posteriors_across_many_domains_sum_exactly(spark):
    train_rows = [(n, f"word{n} " * 5, f"domain{n}") for n in range(70)]
    classifier = fit_domain_classifier(make_labelled_df(spark, train_rows))
    docs = documents(spark, [*train_rows, (70, "word0 " * 90), (71, "unknown " * 700)])
    mix = mix_to_targets(docs, classifier, MixtureConfig(max_steps=2))
    rows = mix.documents.collect()
    domains = mix.groups.where("kind = 'domain'").collect()
    assert len(domains) == 70
    for domain in domains:
        expected_tokens = sum(
            row.n_tokens * row.rate * row.posteriors[domain.name] for row in rows
        )
        assert domain.tokens == pytest.approx(105 if domain.name == "domain0" else 15)
        assert domain.expected_tokens == pytest.approx(expected_tokens)


@pytest.mark.parametrize("weights", [{"web": 2, "books": -1}, {"absent": 1}, {}])
def test_rejects_invalid_weights(spark, classifier, weights):
    with pytest.raises(ValueError, match="weight"):
        mix_to_targets(
            documents(spark, ROWS[:20]),
            classifier,
            MixtureConfig(source_weights=weights),
        )


def test_empty_table(spark, classifier):
    docs = documents(spark, [])
    assert resample(docs, mix_to_targets(docs, classifier)).collect() == []


def test_empty_table_without_labels(spark):
    docs = make_labelled_df(spark, [])
    mix = mix_to_targets(docs, fit_domain_classifier(docs))
    assert mix.groups.collect() == resample(docs, mix).collect() == []
