from collections import Counter

import pytest

import corpus_pipeline
from seatwise import Release
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    make_near_duplicate,
)

BOILERPLATE_TEXT = "kalomi nesuta ripoka lomine sutari"


def write_input(spark, folder, rows) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    def make_row(doc_id: int, text: str, lang: str | None = "aa") -> tuple:
        return doc_id, text, lang, "web" if doc_id % 8 else "books"

    clean = [
        make_row(n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["aa", "aa", "bb"] * 80)
    ]
    dirty = [
        make_row(300, "12 34 !"),
        make_row(301, None),
        make_row(302, generate_text(302, 50, "bb"), None),
    ]
    dirty += [
        make_row(310, BOILERPLATE_TEXT),
        *(make_row(n, f"{generate_text(n)}\n{BOILERPLATE_TEXT}") for n in (311, 312)),
    ]
    dirty += [
        make_row(320, generate_text(320, 200)),
        make_row(321, make_near_duplicate(generate_text(320, 200), 1, 2)),
    ]
    input_dir = write_input(spark, tmp_path, [*clean, *dirty, clean[0]])
    output_dir = tmp_path / "out"
    result = corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()

    release = Release(spark, str(output_dir))
    outputs = [release.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        tuple(output.columns) == corpus_pipeline.DOCUMENT_COLUMNS for output in outputs
    )
    lang_filtered, line_deduped, doc_deduped, mixed = (
        {r.doc_id: r for r in o.collect()} for o in outputs
    )
    assert lang_filtered.keys() == {*range(240), 302, 310, 311, 312, 320, 321}
    assert lang_filtered[302].lang == "bb"
    assert lang_filtered.keys() - line_deduped.keys() == {310}
    assert (line_deduped[311].text, line_deduped[311].n_chars) == (
        generate_text(311),
        len(generate_text(311)),
    )
    assert line_deduped[312] == lang_filtered[312]
    assert line_deduped.keys() - doc_deduped.keys() == {321} and outputs[
        2
    ].count() == len(doc_deduped)
    before, after = (
        Counter(r.source for r in rows.values()) for rows in (doc_deduped, mixed)
    )
    assert after["books"] / before["books"] > 0.7 > after["web"] / before["web"] > 0.3
    assert sorted(r.doc_id for r in result) == sorted(mixed)
    assert all(r.round_trip and len(r.ids) == 4 * r.n_tokens for r in result)

    def fail_if_called(*_):
        raise AssertionError("a completed stage ran again")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, fail_if_called) for name in release.names]
    )
    assert_same_rows(corpus_pipeline.run(spark, input_dir, str(output_dir)), result)


@pytest.mark.parametrize(
    "stage, rows_left",
    list(zip(dict(corpus_pipeline.STAGES).values(), [11, 16, 14, 16, 16])),
)
def test_each_stage_handles_edge_case_rows_with_null_language_and_source(
    spark, stage, rows_left
):
    docs = documents(spark, [(*row, None, None) for row in edge_case_rows()])
    assert len(stage(spark, docs, "unused").collect()) == rows_left


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input(spark, tmp_path, [])).collect() == []
