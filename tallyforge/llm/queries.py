"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.boilerplate import remove_boilerplate
from tallyforge.llm.decontamination import Decontaminator
from tallyforge.llm.jaccard import JaccardJoin
from tallyforge.llm.neighbours import nearest_by_inner_product
from tallyforge.llm.packing import pack_chunks
from tallyforge.llm.personal_data import PII_TYPES, find_personal_data
from tallyforge.llm.repeats import DuplicateSpanFinder
from tallyforge.llm.secret_scan import GENERIC_RULES, BlobScanCache
from tallyforge.llm.tokens import tokenize_and_chunk
from tallyforge.llm.toxicity import fit_toxicity, score_toxicity
from tallyforge.llm.urls import (
    classify_urls,
    match_list_rules,
    mine_block_rules,
    url_path,
)
from tallyforge.runtime import create_local_dataframe
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import SCHEMAS

__all__ = [
    "benchmark_contamination",
    "boilerplate_removal",
    "near_duplicate_groups",
    "nearest_embeddings",
    "personal_data_findings",
    "repeated_passage_removal",
    "secret_findings",
    "sequence_packing",
    "toxicity_scores",
    "url_verdicts",
]

# Numeric columns stored as 32-bit types are widened to 64 bits on read.
CORPUS_SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "documents": SCHEMAS["documents"],
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

TOXICITY_THRESHOLD = 0.3
MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Manually maintained URL rules as (host, path prefix, verdict).
URL_LIST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted`` using a model trained without the labels of the 25% holdout set."""
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_is_held_out())))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_file, MAX_SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )


def _build_span_report(
    findings: DataFrame, span_types: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    """Report each document's base span counts by type, a digest of its base spans, and all its spans as a string."""

    def format_spans(column_name: str) -> Column:
        formatted = F.transform(
            column_name,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(span_type: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == span_type))
            .cast("bigint")
            .alias(f"n_{span_type}")
        )

    digest = F.sha2(format_spans("base"), 256).alias("base_sha256")
    findings = findings.withColumn("base", F.filter("spans", is_base))
    return findings.select(
        "doc_id",
        *map(count_spans, span_types),
        digest,
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 25% holdout set."""
    predictions = classify_toxicity(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in five or more sources from every document."""
    return remove_boilerplate(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_removed", "text"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    groups = JaccardJoin(width=4, percent=85).components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    flagged = Decontaminator().flag(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return flagged.select("doc_id", "contaminated", "item_id", "coverage")


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. Reusing a previous run's ``output_dir`` scans only new content."""
    scan_cache = BlobScanCache(
        spark, JobOutput(spark, "secret_findings", output_dir).path("ledger")
    )
    secret_types = [rule.kind for rule in GENERIC_RULES]
    findings = scan_cache.scan(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings, secret_types, lambda span: span["kind"].isin(secret_types)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 20 or more words, and return counts and a digest of each document's remaining text."""
    cleaned = DuplicateSpanFinder(min_words=20).remove(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the manual rules, falling back to rules mined from labelled pages.

    A page's label comes from the manual rules or, if none match, from the labels of the document whose id ends the
    URL path. Toxic and low-quality documents are labelled as blocked.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    list_rules = create_local_dataframe(
        spark, URL_LIST_RULES, "host string, path string, verdict string"
    )
    doc_id = (
        F.regexp_extract(url_path("url"), r"/([0-9]+)(\.html|/)?$", 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    url_labels = (
        pages.select("url", doc_id)
        .distinct()
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    labelled = match_list_rules(pages, list_rules).join(url_labels, "url", "full")
    is_blocked = F.coalesce(
        F.col("verdict") == "block", (F.col("toxic") == 1) | (F.col("quality") == 0)
    )
    classified = classify_urls(
        pages,
        list_rules,
        mine_block_rules(labelled.select("url", is_blocked.alias("blocked"))),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the unobfuscated spans, plus all detected spans."""
    findings = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(findings, PII_TYPES, lambda span: ~span["disguised"])
