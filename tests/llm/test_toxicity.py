"""Tests for the FTRL update rule and the toxicity classifier on held-out texts. All insults are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.llm.ftrl import FtrlOptimizer
from tallyforge.llm.queries import toxicity_scores
from tallyforge.llm.toxicity import DEFAULT_TOXIC_RATE, fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table
from tests.support import area_under_roc, to_pandas, load, write_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_single_update_matches_closed_form_and_l1_zeroes_weak_features():
    weights = FtrlOptimizer(alpha=0.5, beta=1, l1=0.6, l2=0.25, epochs=1).fit(
        [np.array([0, 1])], [1], np.array([4, 1, 9.0]), 0
    )
    assert weights.tolist() == [pytest.approx((2 - 0.6) / ((1 + 2) / 0.5 + 0.25)), 0, 0]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model across several shards on one toxic word and one toxic skip-gram that is benign when reversed."""
    rng, rows = random.Random(1), []
    for doc_id in range(2400):
        words = generate_words(rng, 30, vocabulary=400)
        phrase = [
            ["gribbler"],
            ["go", words[0], "away"],
            ["away", words[0], "go"],
            ["go"],
            ["away"],
            [],
        ][doc_id % 6]
        rows.append((doc_id, " ".join(words[1:15] + phrase + words[15:])))
    labels = [(doc_id, int(doc_id % 6 < 2)) for doc_id, _ in rows]
    edge_case_labels = [
        (None, 1),
        (5, None),
        (0, 0),
        (9999, 1),
        *((-i, 0) for i in range(1, 7)),
    ]
    docs_df = table(
        spark,
        [
            *rows,
            *rows[:9],
            (None, "go"),
            *((-i, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)),
        ],
    )
    return fit_toxicity(
        docs_df,
        table(spark, labels + edge_case_labels, LABELS_SCHEMA),
        shard_bytes=200_000,
    )


def test_sparse_model_learns_unigrams_and_skip_grams(model):
    scores = model.scores(
        pa.array(["a GRIBBLER!", "go far away", "away we go", "go", "away"])
    ).to_pylist()
    assert [score > 0.5 for score in scores] == [True, True, False, False, False]
    assert 0 < len(model.weights) < 300


def test_scores_every_row_without_truncation(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "calm " * 300_000 + "gribbler"),
        (7, "gribbler"),
        (7, "gribbler"),
    ]
    scored = score_toxicity(table(spark, rows), model).collect()
    assert sorted(str(row.doc_id) for row in scored if row.score > 0.5) == [
        "7",
        "7",
        "None",
    ]
    assert [row.score for row in scored if not row.text] == pytest.approx(
        [1 / (1 + math.exp(-model.intercept))] * 2
    )
    assert [row.weight for row in scored] == ["extra"] * len(rows)


def test_empty_labels_yield_default_score_and_empty_input_yields_no_rows(spark):
    docs_df = table(spark, [(1, "anything")])
    untrained_model = fit_toxicity(docs_df, table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(docs_df, untrained_model).first().score == pytest.approx(
        DEFAULT_TOXIC_RATE
    )
    assert score_toxicity(table(spark, []), untrained_model).count() == 0


def test_query_classifies_held_out_documents_without_label_leakage(
    spark, medium, tmp_path
):
    scores = to_pandas(toxicity_scores(spark, medium))
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    labelled = scores.merge(load(medium, "labels"))
    held_out = labelled[labelled.held_out]
    assert area_under_roc(held_out.toxic, held_out.score) > 0.8
    assert (held_out.predicted == held_out.toxic).mean() > 0.92

    flipped = labelled.assign(toxic=labelled.toxic ^ labelled.held_out.astype(int))
    write_table(tmp_path, "documents", load(medium, "documents").to_dict("records"))
    flipped[["doc_id", "quality", "toxic"]].astype({"toxic": "int32"}).to_parquet(
        tmp_path / "labels.parquet"
    )
    assert to_pandas(
        toxicity_scores(spark, str(tmp_path))
    ).score.tolist() == pytest.approx(scores.score.tolist())
