"""Remove boilerplate lines shared by many sites, using only built-in DataFrame functions.

Text is split on line feeds. Lines are trimmed of surrounding whitespace and compared by 64-bit hash.
Blank lines are never treated as boilerplate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import let
from tallyforge.llm.frames import join_results, checkpoint_with_shuffle_cleanup, row_key
from tallyforge.operators.joins import skew_safe_join

WHITESPACE = " \t\n\v\f\r"

# An estimate is trusted only if it is more than this many standard errors, plus one site, from the threshold.
HLL_MARGIN_STD_ERRORS = 6


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Given (``line``, ``site``) rows, return each ``line`` that occurs on at least ``min_sites`` distinct sites.

    HyperLogLog sketches of 2^``precision`` registers are merged per line, so a line on millions of sites costs one
    sketch per task. Lines whose estimate is near the threshold are then counted exactly. The result includes the
    ``sites`` count and an ``is_exact`` flag.
    """
    margin = 1 + min_sites * HLL_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision)
    sketches = occurrences.groupBy("line").agg(
        F.hll_sketch_agg("site", precision).alias("sketch")
    )
    estimates = sketches.select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    estimates = checkpoint_with_shuffle_cleanup(
        estimates.filter(F.col("sites") >= min_sites - margin)
    )
    is_above_margin = F.col("sites") > min_sites + margin

    borderline = skew_safe_join(
        occurrences, estimates.filter(~is_above_margin), ["line"], "left_semi"
    )
    exact = (
        borderline.groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    approximate = estimates.filter(is_above_margin).withColumn("is_exact", F.lit(False))
    return approximate.unionByName(exact.withColumn("is_exact", F.lit(True)))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITESPACE)))


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
    return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    count_copies_once: bool = False,
) -> DataFrame:
    """Remove from each ``text`` every line that occurs on at least ``min_sites`` distinct values of ``site_col``.

    With ``count_copies_once``, duplicate texts count towards only one of their sites, so that a mirrored article is
    not mistaken for boilerplate and removed from all its mirrors.

    All rows are returned, including duplicates and rows with a null id. The ``n_removed`` line count is added or
    replaced, and other columns are unchanged. Null text stays null, and text that is all boilerplate becomes empty.
    Null sites count as a single site. Empty input produces an empty result.
    """
    hashes = F.transform(F.split("text", "\n"), _line_hash).alias("lines")
    hashed = site_docs = checkpoint_with_shuffle_cleanup(
        docs.select(row_key(), F.xxhash64(site_col).alias("site"), hashes)
    )
    if count_copies_once:
        site_docs = hashed.groupBy("key.digest", "lines").agg(
            F.min("site").alias("site")
        )
    is_non_blank = F.col("line") != _line_hash(F.lit(""))
    occurrences = site_docs.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    ).filter(is_non_blank)

    lines = hashed.select("key", F.posexplode("lines").alias("number", "line")).filter(
        is_non_blank
    )
    boilerplate = skew_safe_join(
        lines, find_boilerplate_lines(occurrences, min_sites), ["line"], "left_semi"
    )
    removals = boilerplate.groupBy("key").agg(F.collect_set("number").alias("numbers"))

    def build_cleaned_columns(removal: Column) -> dict[str, Column]:
        cleaned_text = let(
            F.split("text", "\n"),
            lambda lines: _remove_lines(lines, removal["numbers"]),
        )
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(cleaned_text),
            "n_removed": F.coalesce(F.array_size(removal["numbers"]), F.lit(0)).cast(
                "bigint"
            ),
        }

    return join_results(docs, row_key(), removals, build_cleaned_columns)
