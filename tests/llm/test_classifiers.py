"""Tests for the quality and toxicity models on held-out documents. All junk text and insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ratehouse.llm.quality import (
    bags_of_subwords,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from ratehouse.llm.queries import quality_scores, toxicity_scores
from ratehouse.llm.samples import sample_labelled_texts
from ratehouse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    write_parquet_rows,
    read_parquet_rows,
    table,
    words,
)
from tests.support import to_multiset, records

INSULTS = ("grobnik", "wuzzlehead", "dribbet")


def junk(seed: int, count: int) -> str:
    styles = (
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 9),
    )
    return " ".join(map(styles[seed % 3], words(seed, count)))


def make_labels_df(spark, rows):
    return table(
        spark,
        "doc_id bigint, quality int, toxic int",
        ((doc_id, label, label) for doc_id, label in rows),
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    docs_df = make_documents_df(
        spark, ((n, (prose if n % 4 else junk)(n, 5 + n % 90)) for n in range(240))
    )
    return train_quality_model(
        docs_df,
        make_labels_df(spark, ((n, int(n % 4 > 0)) for n in range(240))),
        steps=3000,
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = (
        f"{prose(n, 20 + n % 70)} {'' if n % 5 else INSULTS[n % 3]} {prose(-n, 30)}"
        for n in range(400)
    )
    labels_df = make_labels_df(spark, ((n, int(n % 5 == 0)) for n in range(400)))
    return train_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df)


def test_quality_filter_classifies_unseen_documents_by_full_text(spark, quality_model):
    good_texts = [prose(n, 60) for n in range(1000, 1030)] + [
        f"{junk(0, 500)} {prose(0, 60_000)}"
    ]
    bad_texts = [junk(n, 60) for n in range(1000, 1030)] + [
        f"{prose(0, 500)} {junk(0, 60_000)}"
    ]
    docs_df = make_documents_df(spark, enumerate(good_texts + bad_texts))
    filtered_df = drop_low_quality(docs_df, quality_model)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df, "doc_id"
    ) == {(n,): 1 for n in range(len(good_texts))}


def test_quality_score_matches_softmax_of_mean_embedding(spark, quality_model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 20),
        prose(1, 20),
        f"{prose(2, 9)} {junk(2, 1)}",
    ]
    scores = dict(
        score_quality(make_documents_df(spark, enumerate(texts)), quality_model)
        .select("doc_id", "score")
        .collect()
    )
    for n, (indices, weights) in enumerate(
        bags_of_subwords(pa.array([text or "" for text in texts]))
    ):
        low_logit, high_logit = (
            weights @ quality_model.embeddings[indices] @ quality_model.output
        )
        assert scores[n] == pytest.approx(
            1 / (1 + np.exp(low_logit - high_logit)), abs=1e-4
        )


def test_locates_toxic_sentence_in_long_document(spark, toxicity_model):
    prefix = f"🪙 {prose('start', 20_000)}.\n"
    sentence = "You are all (GROBNIKS)!"
    rows = [
        (1, f"{prefix}{sentence} {prose('end', 50)}"),
        (2, prefix),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    scored_rows = records(
        score_toxicity(make_documents_df(spark, rows), toxicity_model)
    )
    assert [row["score"] >= 0.3 for row in scored_rows] == [True] + [False] * (
        len(rows) - 1
    )
    assert [
        (span["start"], span["text"])
        for row in scored_rows
        for span in row["offending"]
    ] == [(len(prefix), sentence)]
    assert [row["score"] for row in scored_rows[2:4]] == [0, 0]


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    (row,) = records(
        score_toxicity(
            make_documents_df(spark, [(1, "ka lo. mi ne?\nsu dribbet")]),
            toxicity_model,
            0.0,
        )
    )
    assert [span["text"] for span in row["offending"]] == [
        "ka lo.",
        "mi ne?",
        "su dribbet",
    ]
    assert row["score"] == pytest.approx(
        1 - np.prod([1 - span["score"] for span in row["offending"]])
    )


def test_detects_rare_insult_that_only_cooccurs_with_common_one_in_training(spark):
    insults = {0: "grobnik. dribbet", 5: "grobnik", 10: "grobnik"}
    docs_df = make_documents_df(
        spark,
        (
            (n, f"{prose(n, 40)} {insults.get(n % 15, '')} {prose(-n, 30)}")
            for n in range(300)
        ),
    )
    model = train_toxicity_model(
        docs_df, make_labels_df(spark, ((n, int(n % 5 == 0)) for n in range(300)))
    )
    assert (
        score_toxicity(
            make_documents_df(spark, [(1, f"{prose('new', 60)} dribbet")]), model
        )
        .first()
        .score
        > 0.9
    )


def test_long_benign_document_is_not_flagged_as_toxic(spark):
    docs_df = make_documents_df(
        spark,
        (
            (n, f"{prose(n, 5 + 3 * (n % 97))} {'' if n % 5 else 'grobnik'}")
            for n in range(600)
        ),
    )
    noisy_labels_df = make_labels_df(
        spark, ((n, int(n % 5 == 0 or n % 41 == 0)) for n in range(600))
    )
    model = train_toxicity_model(docs_df, noisy_labels_df)
    assert (
        score_toxicity(make_documents_df(spark, [(1, "Quite fine. " * 20_000)]), model)
        .first()
        .score
        < 0.3
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "text")])
    empty_labels_df = make_labels_df(spark, [])
    quality = train_quality_model(empty_df, empty_labels_df)
    toxicity = train_toxicity_model(single_doc_df, empty_labels_df)
    assert (
        score_quality(empty_df, quality).collect()
        == score_toxicity(empty_df, toxicity).collect()
        == []
    )
    assert (
        score_quality(single_doc_df, quality).first().score == 0.5
        and score_toxicity(single_doc_df, toxicity).first().score < 0.01
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((n, "x" * 10) for n in range(50)),
            (0, "y" * 10),
            (60, "a"),
            (61, "b"),
            (None, "c"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [*((n, n % 2) for n in range(55)), (0, 1), (60, None), (61, 7), (None, 1)],
    )
    texts, targets = sample_labelled_texts(docs_df, labels_df, "toxic", 100, 1000)
    assert len(texts) == 50 and dict(zip(texts.to_pylist(), targets))["y" * 10] == 1
    assert [
        len(sample_labelled_texts(docs_df, labels_df, "toxic", *limits)[0])
        for limits in ((20, 1000), (20, 75))
    ] == [20, 7]


@pytest.mark.parametrize(
    "query, label, fold, folds, accuracy",
    [(quality_scores, "quality", 0, 5, 0.97), (toxicity_scores, "toxic", 2, 4, 0.92)],
)
def test_query_meets_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, fold, folds, accuracy
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    true_labels = {
        row["doc_id"]: row[label] for row in read_parquet_rows(sample_dir, "labels")
    }
    corrupted_labels = [
        (doc_id, value ^ is_held_out(doc_id)) for doc_id, value in true_labels.items()
    ]
    write_parquet_rows(
        tmp_path, "labels", corrupted_labels, doc_id=pa.int64(), **{label: pa.int32()}
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scored_rows = records(query(spark, str(tmp_path)))
    assert len(scored_rows) == len(read_parquet_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= accuracy
    )
