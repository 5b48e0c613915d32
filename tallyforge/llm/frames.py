"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.words import slices_by_bytes
from tallyforge.operators.joins import skew_safe_join
from tallyforge.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage and let Spark delete its upstream shuffle files immediately.

    A job with several such steps then only needs enough scratch space for its largest step.
    """
    conf = df.sparkSession.conf
    # A DataFrame reads this config at creation, so enable it on the session just long enough to create one.
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "false":
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return materialize(df)


def row_key() -> Column:
    """Build a join key that identifies a document even if its id is null or not unique. Duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")


def sanitised_text() -> Column:
    """Return an Arrow-safe ``text`` column, with invalid UTF-8 replaced and nulls converted to empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per non-null ``doc_id``, keeping the lexicographic maximum if duplicates conflict."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", sanitised_text()
    )
    return docs_with_id.groupBy("doc_id").agg(F.max("text").alias("text"))


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``df`` and add the columns that ``build_columns`` derives from each result struct.

    ``results`` must have the join key as its first column and one row per key. The struct is null for unmatched rows.
    New columns replace existing ones of the same name, and all other columns are preserved regardless of name.
    """
    unique_prefix = "_" * max(map(len, df.columns))
    key_col = f"{unique_prefix}key"
    result_col = f"{unique_prefix}result"
    result_structs = results.select(
        results.columns[0], F.struct(*results.columns[1:])
    ).toDF(key_col, result_col)
    joined = skew_safe_join(
        df.withColumn(key_col, key), result_structs, [key_col], "left"
    )
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to the sanitised ``text`` and any ``extra_cols``, one batch of rows at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[batch] for column in columns))
                for batch in slices_by_bytes(columns[0])
            ]
        )

    return F.arrow_udf(apply, return_type)(sanitised_text(), *extra_cols)
