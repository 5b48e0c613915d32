"""Detect documents that contain benchmark items, even fragmented or reordered, using greedy string tiling.

Matching ignores case and punctuation. A seed is an n-gram of ``min_match`` words. Every tile consists of seeds, so
joining on seeds finds all candidate pairs that could reach the coverage threshold, and only those are tiled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import (
    join_results,
    checkpoint_with_shuffle_cleanup,
    row_key,
    text_udf,
)
from tallyforge.llm.tiling import greedy_string_tiling
from tallyforge.llm.words import (
    Words,
    span_coverage_mask,
    to_list_array,
    rolling_hashes,
)
from tallyforge.operators.joins import skew_safe_join

# The seed filter is 2^26 bits (8 MB) regardless of benchmark size. False positives only add rows to the join input.
FILTER_BITS = 26

_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item_start", "doc_start", "length")])
)


@dataclass(frozen=True)
class Decontaminator:
    """Detects leaks: documents whose tiles of ``min_match`` or more words cover at least ``percent`` of an item's words.

    Seeds shared by more than ``stock_phrase_items`` items are excluded from the join when that cannot change the
    result. Null or empty texts and items shorter than ``min_match`` words never match. Duplicate rows count once, null
    ids are treated like any other id, and extra columns are ignored. If either input is empty, there are no leaks.
    """

    min_match: int = 4
    percent: int = 50
    stock_phrase_items: int = 16

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per leak with ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (as word offsets)."""
        return self._leaks(docs, benchmark).select(
            "key.doc_id", "item_id", "coverage", "tiles"
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add or replace ``contaminated``, plus the ``item_id`` and ``coverage`` of each row's highest-coverage leak.

        Ties are broken by the smallest ``item_id``. Clean documents get a null ``item_id`` and a coverage of 0.
        """
        top_leak = F.min(
            F.struct((-F.col("coverage")).alias("order"), "item_id", "coverage")
        ).alias("worst")
        leaks = (
            self._leaks(docs, benchmark)
            .groupBy("key")
            .agg(top_leak)
            .select("key", "worst.*")
        )

        def build_flag_columns(leak: Column) -> dict[str, Column]:
            coverage = F.coalesce(leak["coverage"], F.lit(0.0))
            return {
                "contaminated": leak.isNotNull(),
                "item_id": leak["item_id"],
                "coverage": coverage,
            }

        return join_results(docs, row_key(), leaks, build_flag_columns)

    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = self._items(benchmark)
        excerpts = self._excerpts(docs, _build_seed_filter(items))
        doc_seeds = excerpts.select(
            "key", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        pairs = skew_safe_join(doc_seeds, self._telling_seeds(items), ["seed"]).groupBy(
            "key", "item", "missing"
        )
        pairs = pairs.agg(F.collect_set("start").alias("starts"))
        pairs = pairs.filter(self._words_under(F.col("starts")) >= F.col("missing"))
        pairs = pairs.join(excerpts.select("key", "excerpt", "positions"), "key").join(
            items.drop("seeds"), "item"
        )

        tile_udf = F.arrow_udf(
            self._tile, "array<struct<item_start: int, doc_start: int, length: int>>"
        )
        tiled = pairs.withColumn(
            "tiles", tile_udf.asNondeterministic()("words", "excerpt", "positions")
        )
        n_covered = F.aggregate(
            "tiles.length", F.lit(0), lambda acc, length: acc + length
        )
        coverage = (n_covered / F.size("words")).alias("coverage")
        return tiled.filter(n_covered >= F.col("needed")).select(
            "key", "item.item_id", coverage, "tiles"
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return each distinct ``item`` with its hashed ``words``, ``seeds`` and word count ``needed`` for a leak."""

        def hash_words_and_seeds(texts: pa.Array) -> pa.StructArray:
            words = Words.folded(texts)
            seeds = rolling_hashes(words.hashes, self.min_match)[
                words.window_starts(self.min_match)
            ]
            columns = to_list_array(words.hashes, words.counts), to_list_array(
                seeds, np.maximum(words.counts - self.min_match + 1, 0)
            )
            return pa.StructArray.from_arrays(columns, ["words", "seeds"])

        item_key = F.struct("item_id", F.xxhash64("text").alias("digest")).alias("item")
        hashes = text_udf(
            hash_words_and_seeds, "words array<bigint>, seeds array<bigint>"
        ).alias("hashes")
        items = (
            benchmark.select("item_id", "text")
            .distinct()
            .select(item_key, hashes)
            .select("item", "hashes.*")
        )
        return checkpoint_with_shuffle_cleanup(
            items.withColumn(
                "needed", F.ceil(F.size("words").cast("bigint") * self.percent / 100)
            )
        )

    def _words_under(self, starts: Column) -> Column:
        """Count the distinct word positions covered by the seeds at ``starts``."""
        spans = F.transform(
            starts, lambda start: F.sequence(start, start + self.min_match - 1)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def _telling_seeds(self, items: DataFrame) -> DataFrame:
        """Return the seeds to join on, with the word count still ``missing`` for a leak if all pruned seeds match.

        A common seed would pair every document containing it with every item containing it. Such seeds are assumed
        to match and pruned from the join, unless they alone reach the item's coverage threshold.
        """
        seeds = items.select(
            "item", "needed", F.posexplode("seeds").alias("start", "seed")
        )
        seed_flags = seeds.groupBy("seed").agg(
            (F.count_distinct("item") > self.stock_phrase_items).alias("is_stock")
        )
        per_item = skew_safe_join(seeds, seed_flags, ["seed"]).groupBy("item", "needed")
        per_item = per_item.agg(
            F.collect_list(F.struct("start", "seed", "is_stock")).alias("seeds"),
            F.collect_list(F.when(F.col("is_stock"), F.col("start"))).alias("stock"),
        )
        n_remaining = F.col("needed") - self._words_under(F.col("stock"))
        seeds = per_item.withColumn("rest", n_remaining).select(
            "item", "needed", "rest", F.inline("seeds")
        )
        can_prune = F.col("rest") > 0
        missing = (
            F.when(can_prune, F.col("rest")).otherwise(F.col("needed")).alias("missing")
        )
        return seeds.filter(~(can_prune & F.col("is_stock"))).select(
            "seed", "item", "start", missing
        )

    def _excerpts(self, docs: DataFrame, seed_filter: np.ndarray) -> DataFrame:
        """For each document with ``seeds`` that pass the filter, return those seeds and the word spans they cover.

        No tile can lie outside these spans, so the full texts are read once and never shuffled.
        """
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

        def extract_excerpts(texts: pa.Array) -> pa.StructArray:
            words = Words.folded(texts)
            starts = words.window_starts(self.min_match)
            seeds = rolling_hashes(words.hashes, self.min_match)[starts]
            slots = (seeds >> (64 - FILTER_BITS)).view(np.int64)
            hits = np.flatnonzero(
                broadcast_filter.value[slots >> 6] >> (slots & 63) & 1
            )
            starts, seeds = starts[hits], seeds[hits]
            is_covered = span_coverage_mask(
                len(words.starts), starts, starts + self.min_match
            )
            # Keep the word after each span as a zero sentinel, so matches cannot cross span boundaries.
            keep_indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
            sizes = np.diff(np.searchsorted(keep_indices, words.bounds))
            columns = [
                to_list_array(seeds, np.diff(np.searchsorted(starts, words.bounds))),
                to_list_array(
                    words.hashes[keep_indices] * is_covered[keep_indices], sizes
                ),
                to_list_array(
                    keep_indices - words.bounds[words.owners[keep_indices]], sizes
                ),
            ]
            return pa.StructArray.from_arrays(
                columns, ["seeds", "excerpt", "positions"]
            )

        excerpt_col = text_udf(
            extract_excerpts,
            "seeds array<bigint>, excerpt array<bigint>, positions array<bigint>",
        )
        non_empty = F.filter(
            F.array(excerpt_col), lambda excerpt: F.size(excerpt["seeds"]) > 0
        )
        return checkpoint_with_shuffle_cleanup(
            docs.select(row_key(), F.inline(non_empty)).dropDuplicates(["key"])
        )

    def _tile(
        self, items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        def tile_pair(
            item: pa.ListScalar, excerpt: pa.ListScalar, offsets: pa.ListScalar
        ) -> list[tuple[int, int, int]]:
            pattern, text = (
                tokens.values.to_numpy().view(np.uint64) for tokens in (item, excerpt)
            )
            tiles = sorted(greedy_string_tiling(pattern, text, self.min_match))
            return [
                (tile.pattern_start, offsets[tile.text_start].as_py(), tile.length)
                for tile in tiles
            ]

        return pa.array(list(map(tile_pair, items, excerpts, positions)), _TILES_TYPE)


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap (a single-hash Bloom filter) with the bit for every benchmark seed set."""
    slots = items.select(F.explode("seeds")).select(
        F.shiftrightunsigned("col", 64 - FILTER_BITS).alias("slot")
    )
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell"))
    cells = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap
