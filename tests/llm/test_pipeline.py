"""Tests for the corpus pipeline stages, each run on the previous stage's output. Low-quality text is synthetic."""

import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from porchlight.llm import corpus
from porchlight.llm.corpus import DOCUMENTS, LABELS
from porchlight.llm.tasks import store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    values,
    with_conflicting_columns,
)
from tests.support.builders import make_dataframe, write_table

SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "es": "ción ñ os as qu ll ado ci ja bo",
}
CLEAN = range(60)
JUNK = range(100, 120)
UNREADABLE = range(200, 206)
COPIES = range(300, 303)


def make_document(doc_id, text, lang=None) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang}


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    languages = enumerate([*SYLLABLES] * 30)
    clean = [
        make_document(
            n, generate_text(n, 80 + 9 * n, SYLLABLES[lang]), lang if n % 7 else None
        )
        for n, lang in languages
    ]
    low_quality = [
        make_document(n, generate_text(n, n).upper().replace(" ", "### "), "en")
        for n in JUNK
    ]
    unreadable = [
        make_document(n, text, "en") for n, text in zip(UNREADABLE, EDGE_CASE_TEXTS[:5])
    ] + [make_document(205, "漢字")]
    duplicates = [
        make_document(n, clean[5]["text"] + suffix)
        for n, suffix in zip(COPIES, ["", " os", " as"])
    ]
    data_dir = write_table(
        tmp_path_factory.mktemp("corpus"),
        DOCUMENTS,
        [*clean, clean[0], *low_quality, *unreadable, *duplicates],
    )
    return write_table(
        data_dir,
        LABELS,
        [{"doc_id": n, "quality": int(n in CLEAN)} for n in (*CLEAN, *JUNK)],
    )


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, planted):
    docs = with_conflicting_columns(DOCUMENTS.load(spark, planted))
    expected_ids = values(docs, col("doc_id"))
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [UNREADABLE, JUNK, [0, *COPIES]]
    ):
        filtered_df = store(stage(spark, docs, planted))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert filtered_df.dtypes == docs.dtypes
        assert values(filtered_df, col("doc_id")) == expected_ids
        docs = filtered_df
    assert values(
        corpus_pipeline.run(spark, planted).filter("piece = 0"), col("doc_id")
    ) == list(CLEAN)


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted, tmp_path, monkeypatch, capsys
):
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id BETWEEN 1 AND 9")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        return docs.filter("doc_id < 5").withColumn(
            "checked", assert_true(col("doc_id") < 2 * len(calls)).isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    argv = [planted, f"{tmp_path}/stages", f"{tmp_path}/manifest"]
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["first", "second", "second"]
    assert values(spark.read.parquet(argv[2]), col("doc_id")) == [1, 2, 3, 4]
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "first: 9 rows",
        "second: 4 rows",
    ]


@pytest.mark.parametrize("position, n_rows", [(0, 0), (1, 7), (2, 2), (3, 300)])
def test_stage_handles_nulls_duplicates_and_long_text_without_labels(
    spark, tmp_path, position, n_rows
):
    rows = [
        *[make_document(None, None), make_document(1, "")] * 3,
        make_document(2, "a " * 600_500),
    ]
    docs, (_, stage) = (
        with_conflicting_columns(make_dataframe(spark, DOCUMENTS, rows)),
        corpus_pipeline.STAGES[position],
    )
    assert (
        len(stage(spark, docs, write_table(tmp_path, LABELS, [])).collect()) == n_rows
    )


def test_rejects_checkpoint_dir_when_inputs_or_config_change(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("all", lambda spark, docs, data_dir: docs)]
    )
    (tmp_path / "data").mkdir()
    data_dir = write_table(
        write_table(tmp_path / "data", DOCUMENTS, [make_document(1, "one")]), LABELS, []
    )
    corpus_pipeline.prepare(spark, data_dir, f"{tmp_path}/stages")
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="other thresholds"
    ):
        patch.setattr(corpus, "MIN_QUALITY_SCORE", 0.9)
        corpus_pipeline.prepare(spark, data_dir, f"{tmp_path}/stages")
    write_table(data_dir, DOCUMENTS, [make_document(2, "two")], 1)
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.prepare(spark, data_dir, f"{tmp_path}/stages")


def test_fitted_quality_stage_treats_null_as_empty_and_does_not_truncate(
    spark, planted
):
    junk_suffix_text = generate_text(1, 300, SYLLABLES["en"]) + generate_text(
        2, 100_000
    ).upper().replace(" ", "### ")
    edge_case_rows = [
        make_document(*row)
        for row in enumerate([None, "", junk_suffix_text, junk_suffix_text[:1500]], 400)
    ]
    docs = DOCUMENTS.load(spark, planted).union(
        make_dataframe(spark, DOCUMENTS, edge_case_rows * 2)
    )
    output_ids = values(
        corpus_pipeline.keep_good_quality(spark, docs, planted).filter("doc_id >= 400"),
        col("doc_id"),
    )
    assert (output_ids.count(400), output_ids.count(402), output_ids.count(403)) == (
        output_ids.count(401),
        0,
        2,
    )


def test_null_and_empty_texts_are_treated_as_duplicates(spark):
    rows = [
        make_document(None, None),
        make_document(3, None),
        make_document(2, ""),
        make_document(1, " "),
    ]
    deduplicated_df = corpus_pipeline.keep_one_per_group(
        spark, make_dataframe(spark, DOCUMENTS, rows), ""
    )
    assert values(deduplicated_df, col("text")) == [" ", ""]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_table(write_table(tmp_path, DOCUMENTS, []), LABELS, [])
        ).collect()
        == []
    )
