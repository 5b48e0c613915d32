"""Corpus preparation pipeline: filter, clean, deduplicate, decontaminate and pack documents into training sequences.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema and drop any extra
columns, regardless of name. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.boilerplate import WHITESPACE, remove_boilerplate
from tallyforge.llm.decontamination import Decontaminator
from tallyforge.llm.jaccard import JaccardJoin
from tallyforge.llm.queries import (
    classify_toxicity,
    build_packing_plan,
    read_corpus_table,
)
from tallyforge.sources.outputs import JobOutput

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Rows are classified independently on text only, treating null as empty. If there are no labels, all rows are kept.
    """
    classified_df = classify_toxicity(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )
    return classified_df.filter(F.col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and drop documents that become blank as a result.

    Exact duplicates count as one source and are deduplicated in the next stage. ``n_chars`` is recomputed when the
    text changes. Rows with no lines removed, including those with null or empty text, pass through unchanged.
    """
    cleaned_df = remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), count_copies_once=True
    )
    is_unchanged = F.col("n_removed") == 0
    cleaned_df = cleaned_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    )
    return cleaned_df.filter(
        is_unchanged | (F.btrim("text", F.lit(WHITESPACE)) != "")
    ).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each connected component of near-duplicate documents.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8. Identical rows are
    deduplicated. Rows with a null ID or no words never match and are kept.
    """
    components_df = JaccardJoin(width=5, percent=80).components(
        docs.select(*DOCUMENT_COLUMNS)
    )
    return (
        components_df.filter(F.col("component_id").eqNullSafe(F.col("doc_id")))
        .select(*DOCUMENT_COLUMNS)
        .distinct()
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least half of a ``benchmark`` item, regardless of ID. Null and empty texts are kept."""
    flagged_df = Decontaminator().flag(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into 1,024-token sequences. Null or empty text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage name and reading it back."""
    output = JobOutput(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs
