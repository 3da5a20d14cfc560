"""Tests for the corpus pipeline, using a synthetic corpus with documents targeting each filtering stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from ratehouse.llm.queries import read_table
from ratehouse.session import write_scratch_table
from tests.llm.made_up import (
    replace_random_words,
    prose,
    write_parquet_rows,
    with_clashing_columns,
    words,
)
from tests.support import to_multiset, records

LEAK = prose("leak", 30)
PASSAGE = prose("passage", 60)


def write_corpus(output_dir, docs: list[tuple]) -> str:
    long_type, string_type = pa.int64(), pa.string()
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in docs]
    write_parquet_rows(
        output_dir,
        "documents",
        rows,
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
    )
    labels = [(doc_id, int("###" not in (text or ""))) for doc_id, text in docs]
    write_parquet_rows(
        output_dir, "labels", labels, doc_id=long_type, quality=pa.int32()
    )
    write_parquet_rows(
        output_dir, "benchmark", [(1, LEAK)], item_id=long_type, text=string_type
    )
    return str(output_dir)


@pytest.fixture
def corpus(tmp_path) -> str:
    clean_docs = [(n, prose(n, 20 + n)) for n in range(60)] + [
        (60, None),
        (None, prose("no id", 20_000)),
    ]
    low_quality_docs = [(n, "### ".join(words(n, 40))) for n in range(100, 120)]
    duplicate_docs = [
        (200, prose(59, 79)),
        (201, replace_random_words(prose(58, 78), 0, 1)),
        clean_docs[0],
        (202, ""),
    ]
    repeated_passage_docs = [
        (300, f"{prose(300, 70)} a {PASSAGE}"),
        (301, f"{PASSAGE} b {prose(301, 70)}"),
        (302, PASSAGE),
    ]
    return write_corpus(
        tmp_path,
        [
            *clean_docs,
            *low_quality_docs,
            *duplicate_docs,
            *repeated_passage_docs,
            (400, f"{prose(400, 50)} {LEAK}"),
        ],
    )


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs_df = with_clashing_columns(read_table(spark, corpus, "documents"))
    expected_dtypes, removed_ids, stage_input_rows = docs_df.dtypes, [], []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage_input_rows, docs_df = records(docs_df), write_scratch_table(
            stage(spark, docs_df, corpus), name
        )
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in to_multiset(stage_input_rows, "doc_id")
                - to_multiset(docs_df, "doc_id")
            )
        )
    assert removed_ids == [list(range(100, 120)), [0, 200, 201, 202], [302], [400], []]

    texts = {row["doc_id"]: row["text"] for row in stage_input_rows}
    assert (texts[5], texts[300], texts[301]) == (
        prose(5, 25),
        f"{prose(300, 70)} a",
        f"b {prose(301, 70)}",
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["n_words"] == "extra"
        for row in stage_input_rows
    )


def test_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed_df.collect() == [] and {"sequence_id", "offset", "ids"} < set(
        packed_df.columns
    )
