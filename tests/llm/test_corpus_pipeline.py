"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

import corpus_pipeline
from ridetide.llm.execution import materialize
from ridetide.llm.queries import read_table
from tests.llm.support import (
    SYLLABLES,
    count_by_columns,
    make_doc,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA, items

BENCHMARK_QUOTE = generate_text(12, 5_000)
CLEAN_DOCS = [
    make_doc(
        doc_id, generate_text(120, doc_id, lang), lang, "web" if doc_id % 5 else "wiki"
    )
    for doc_id, lang in enumerate(list(SYLLABLES) * 20)
]
FOREIGN_LANGUAGE_DOC = make_doc(100, "это совсем другой язык " * 20, lang=None)
DUPLICATE_DOCS = [
    make_doc(101, CLEAN_DOCS[0]["text"]),
    make_doc(102, CLEAN_DOCS[3]["text"] + " then"),
]
CONTAMINATED_DOC = make_doc(103, f"{generate_text(50, 103)} {BENCHMARK_QUOTE}")


def test_each_stage_outputs_expected_rows_and_preserves_schema(spark, folder_with):
    folder_with(items((1, BENCHMARK_QUOTE)), "benchmark", BENCHMARK_SCHEMA)
    data_dir = folder_with(
        [
            *CLEAN_DOCS,
            FOREIGN_LANGUAGE_DOC,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *make_edge_case_documents(),
        ]
    )
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    id_counts = [
        Counter({doc_id: n for (doc_id,), n in count_by_columns(df, "doc_id").items()})
        for df in stage_dfs
    ]
    raw, lang_filtered, deduplicated, decontaminated, mixed, written = id_counts

    assert {100, 900, 901, 902} <= (raw - lang_filtered).keys()
    assert lang_filtered - deduplicated == {101: 1, 102: 1, 907: 2}
    assert deduplicated - decontaminated == {103: 1}
    assert decontaminated.keys() >= {903, 906, None, *range(len(CLEAN_DOCS))}
    assert {mixed[row["doc_id"]] for row in CLEAN_DOCS if row["source"] == "wiki"} == {
        3
    }
    assert mixed.keys() <= decontaminated.keys() and written == mixed


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)]])
def test_empty_or_fully_filtered_corpus_produces_no_tokens(
    spark, folder_with, rows, tmp_path
):
    folder_with([], "benchmark", BENCHMARK_SCHEMA)
    assert (
        corpus_pipeline.run(
            spark, folder_with(rows), str(tmp_path / "tokens")
        ).collect()
        == []
    )
    assert (tmp_path / "tokens" / "manifest").exists()


def test_deletes_intermediate_output_after_next_stage_and_preserves_input(
    spark, folder_with, monkeypatch
):
    input_files, existing_per_stage = [], []

    def spy_stage(spark, docs, sf_dir):
        input_files.append(Path(unquote(urlparse(docs.inputFiles()[0]).path)))
        existing_per_stage.append(
            [index for index, file in enumerate(input_files) if file.exists()]
        )
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", spy_stage)] * 4)
    corpus_pipeline.run(spark, folder_with(CLEAN_DOCS))
    assert existing_per_stage == [[0], [0, 1], [0, 2], [0, 3]]
    assert [file.exists() for file in input_files] == [True, False, False, False]


def test_main_rejects_existing_output_before_reading_input(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    (tmp_path / "manifest").mkdir()
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path / "no tables"), str(tmp_path)])
    assert "already holds token files" in capsys.readouterr().err
