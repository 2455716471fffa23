from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tallyhouse.frames import create_small_df
from tallyhouse.storage.scratch import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_corpus_rows,
)
from tests.support import collect_rows


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, corpus)
    rows = collect_rows(result_df)
    if name != "sentencepiece":
        assert result_df.dtypes == no_docs.dtypes
        assert rows and set(rows) <= set(EDGE_CASE_DOCUMENTS)
    if name in ("pii", "sentencepiece"):
        assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert stage(spark, no_docs, corpus).collect() == []


def test_each_stage_takes_effect_and_run_chains_all_stages(spark, corpus, tmp_path):
    # The email address is synthetic.
    clean_text = generate_text(1, 3000)
    email = "ann.lee@mail.example.com"
    injected_texts = {
        -5: clean_text,
        -4: clean_text,
        -3: clean_text + " Theron.",
        -2: "BUY!! NOW!! " * 200,
        -1: f"{generate_text(2, 200)} {email} {generate_text(3, 200)}",
    }
    rows = [
        tuple(map(row.get, DOCUMENT_COLUMNS))
        for row in read_corpus_rows(corpus, "documents")
    ]
    rows += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs_df = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/labels.parquet").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_texts = {}
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_texts[name] = dict(collect_rows(docs_df, "doc_id", "text"))
    assert injected_texts.keys() & stage_texts["quality"] == {-5, -4, -3, -1}
    assert injected_texts.keys() & stage_texts["near_dedup"] == {-5, -1}
    assert stage_texts["pii"].keys() == stage_texts["near_dedup"].keys()
    assert stage_texts["pii"][-5] == clean_text and email not in stage_texts["pii"][-1]
    assert stage_texts["mixing"].items() <= stage_texts["pii"].items()
    assert len(stage_texts["mixing"]) == pytest.approx(
        len(stage_texts["pii"]) / 2, rel=0.15
    )

    encoded_rows = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "round_trip"
    )
    assert sorted(encoded_rows) == [
        (doc_id, True) for doc_id in sorted(stage_texts["mixing"])
    ]
