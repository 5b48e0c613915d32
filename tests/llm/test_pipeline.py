"""Tests for each stage of the corpus pipeline, using a corpus with injected synthetic documents."""

import random
import shutil
from itertools import pairwise

import pandas as pd
import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run_pipeline
from tallyforge.sources.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    read_parquet_rows,
    table,
)
from tests.support import write_table


@pytest.fixture(scope="module")
def stages(spark, medium, tmp_path_factory):
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    article = generate_words(rng, 300)
    benchmark_words = read_parquet_rows(medium, "benchmark", "text")[0][0].split()
    injected_docs = {
        5000: " ".join(generate_words(rng, 50))
        + " stupid worthless idiot, pathetic loser, disgusting scum",
        5010: " ".join(apply_random_edits(rng, article, 2)),
        5020: " ".join(
            generate_words(rng, 50)
            + benchmark_words[len(benchmark_words) // 2 :]
            + benchmark_words[: len(benchmark_words) // 2]
        ),
        **{5001 + i: " ".join(article) for i in range(6)},
        **{5030 + i: " ".join(generate_words(rng, 50)) + "\nw1 w2" for i in range(5)},
        5035: "w1 w2",
        **dict(enumerate(EDGE_CASE_TEXTS, 5040)),
    }
    rows = [
        (doc_id, text, None, f"site{doc_id}", None)
        for doc_id, text in injected_docs.items()
    ]
    rows += read_parquet_rows(medium, "documents", *DOCUMENT_COLUMNS)
    rows += [*[(5050, "w3", None, None, 2)] * 2, (None, "w3", "", "", 2)]
    write_table(
        data_dir, "documents", [dict(zip(DOCUMENT_COLUMNS, row)) for row in rows]
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{medium}/{name}.parquet", data_dir)
    run_pipeline(spark, str(data_dir), str(data_dir / "out"))
    output_paths = [data_dir / "out" / name for name, _ in STAGES]
    return [
        pd.read_parquet(path)
        for path in (data_dir / "documents.parquet", *output_paths)
    ]


def test_each_stage_drops_only_expected_injected_documents(stages):
    injected_ids = [
        {doc_id for doc_id in stage.doc_id if doc_id >= 5000} for stage in stages
    ]
    dropped_ids = [before - after for before, after in pairwise(injected_ids)]
    assert dropped_ids == [{5000}, {5035}, {*range(5002, 5007), 5010}, {5020}, set()]
    assert all(list(stage) == list(DOCUMENT_COLUMNS) for stage in stages[:-1])


def test_retained_documents_are_cleaned_and_packed(stages):
    *_, retained, packed = stages
    footer_docs = retained[retained.doc_id.between(5030, 5034)]
    assert (
        not footer_docs.text.str.contains("\n").any()
        and (footer_docs.n_chars == footer_docs.text.str.len()).all()
    )
    assert ((retained.doc_id == 5050).sum(), retained.doc_id.isna().sum()) == (1, 1)
    assert (packed.piece == 0).sum() == len(retained) > 0.65 * len(stages[0])


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_accepts_empty_table_with_extra_columns(spark, small, stage):
    assert stage(spark, table(spark, [], SCHEMAS["documents"]), small).count() == 0
