"""Exact Jaccard similarity self-join on document word shingles, using PartEnum signatures.

Text is split on ASCII whitespace and ASCII letters are lowercased. A document's shingle set contains the 64-bit hashes
of its distinct ``width``-word n-grams, or of the whole word sequence if it is shorter. Null or blank text produces an
empty set and never matches. Rows with a null ``doc_id`` are excluded from matching, and duplicate ids are resolved by
keeping the maximum text. Other columns are ignored, and empty input produces an empty result.

Documents that share a signature form a bucket. A bucket's candidate pairs are never materialised: its members are
compared in tiles (pairs of size-bounded blocks), and each tile returns only verified matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import has_multiple_values
from tallyforge.llm.frames import (
    join_results,
    checkpoint_with_shuffle_cleanup,
    text_udf,
    deduplicate_texts_by_id,
)
from tallyforge.llm.partenum import PartEnum
from tallyforge.llm.postings import Occurrences, find_repeated_keys
from tallyforge.llm.words import (
    Words,
    counts_to_offsets,
    to_list_array,
    mix64,
    concat_ranges,
    rolling_hashes,
)
from tallyforge.operators.graphs import connected_components
from tallyforge.operators.joins import skew_safe_join
from tallyforge.operators.ordered import OrderedRows

# Fixed cost added to each document's shingle count when sizing blocks, so documents per block are also bounded.
DOCUMENT_OVERHEAD = 64


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the shingle count per text."""
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    offsets = counts_to_offsets(counts)
    is_short = words.counts < width
    shingles = np.empty(offsets[-1], np.uint64)
    shingles[np.repeat(~is_short, counts)] = rolling_hashes(words.hashes, width)[
        words.window_starts(width)
    ]
    for length in range(1, width):
        short_rows = np.flatnonzero(words.counts == length)
        sequences = words.hashes[words.bounds[short_rows, None] + np.arange(length)]
        shingles[offsets[short_rows]] = rolling_hashes(sequences, length)[:, 0]
    shingles = mix64(shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, offsets)
    )


def _flatten_shingles(documents: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened ``shingles`` column, the row index of each shingle, and the shingle count per row."""
    shingle_sets = documents["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    return (
        shingle_sets.flatten().to_numpy(),
        np.repeat(np.arange(len(sizes)), sizes),
        sizes,
    )


def _count_shingles(block: pa.Table) -> pa.Table:
    """Pre-aggregate the shingles of a block.

    A shingle found in multiple groups produces one row with a null ``doc_id``; any other produces one row per document.
    """
    shingles, doc_indices, _ = _flatten_shingles(block)
    unique_shingles, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    groups = block["group"].to_numpy()[doc_indices]
    is_shared = np.bincount(inverse, groups != groups[first_indices][inverse]) > 0
    unshared = block.select(["doc_id", "group", "size"]).take(
        doc_indices[~is_shared[inverse]]
    )
    unshared = unshared.append_column(
        "shingle", pa.array(shingles[~is_shared[inverse]])
    )
    return pa.concat_tables(
        [unshared, pa.table({"shingle": unique_shingles[is_shared]})],
        promote_options="default",
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity self-join that matches two documents when 100 * intersection >= ``percent`` * union.

    ``block_shingles`` and ``crowded_bucket`` affect only performance. The first is the target block size in shingles.
    Buckets larger than the second are treated as hot, and their members are prefiltered before comparison.
    """

    width: int = 5
    percent: int = 80
    block_shingles: int = 1 << 17
    crowded_bucket: int = 256

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return matching pairs as (``a``, ``b``, ``similarity``) with a < b.

        Documents with identical shingle sets are represented by their smallest id. Each duplicate is paired once with
        its representative, with a similarity of 1. Matches between different sets are reported for representatives only.
        """
        candidates = self._candidates(docs)
        duplicates = self._links_to_leaders(candidates).filter("is_copy")
        deduplicated = candidates.join(
            duplicates, F.col("doc_id") == F.col("b"), "left_anti"
        )
        edges = self._links_across_groups(
            candidates,
            deduplicated.withColumn("group", F.col("doc_id")),
            every_pair=True,
        )
        return edges.union(duplicates.select("a", "b", F.lit(1.0)))

    def components(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``n_shingles`` and ``component_id``, the smallest id in each row's connected component.

        Each document is first compared with up to two of its bucket leaders, which clusters duplicate groups of any
        size in linear time. Only distinct sets that still share a bucket with another group are compared in tiles.
        """
        candidates = self._candidates(docs)
        leader_edges = self._links_to_leaders(candidates)
        groups = checkpoint_with_shuffle_cleanup(
            connected_components(leader_edges)
        ).toDF("doc_id", "group")
        deduplicated = candidates.join(
            leader_edges.filter("is_copy"), F.col("doc_id") == F.col("b"), "left_anti"
        )
        grouped = deduplicated.join(groups, "doc_id", "left").withColumn(
            "group", F.coalesce("group", "doc_id")
        )
        cross_group_edges = checkpoint_with_shuffle_cleanup(
            self._links_across_groups(candidates, grouped, every_pair=False)
        )
        components = checkpoint_with_shuffle_cleanup(
            connected_components(cross_group_edges.select("a", "b").union(groups))
        )

        shingle_count = text_udf(
            lambda texts: pa.array(compute_shingle_sets(texts, self.width)[1]), "bigint"
        )
        return join_results(
            docs.withColumn("n_shingles", shingle_count),
            F.col("doc_id"),
            components,
            lambda result: {"component_id": F.coalesce(result["component"], "doc_id")},
        )

    def _is_similar[T: (Column, np.ndarray)](self, overlap: T, total_size: T) -> T:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _is_crowded(self) -> Column:
        return F.col("bucket.size") > self.crowded_bucket

    def _candidates(self, docs: DataFrame) -> DataFrame:
        """Return documents that share a signature, with their ``shingles`` and ``buckets`` (smallest bucket first).

        Buckets are keyed by size and leader (smallest ``doc_id``). This collapses the many signatures of a duplicate
        group into one bucket, and is safe because merging buckets can only add candidates.
        """
        scheme = PartEnum(self.percent)

        def compute_signatures(texts: pa.Array) -> Occurrences:
            shingles, sizes = compute_shingle_sets(texts, self.width)
            doc_indices, keys = scheme.sign(shingles, sizes)
            # Add a hash of the whole set so that the leader of a duplicate's smallest bucket is its first occurrence.
            non_empty = np.flatnonzero(sizes)
            keys = np.append(
                keys, np.add.reduceat(shingles, counts_to_offsets(sizes)[non_empty])
            )
            return (
                np.append(doc_indices, non_empty),
                keys,
                np.zeros(len(keys), np.int32),
            )

        bucket = F.struct(
            F.col("count").alias("size"), F.col("first.doc_id").alias("leader")
        )
        buckets = find_repeated_keys(docs, compute_signatures).groupBy("doc_id")
        buckets = buckets.agg(F.sort_array(F.collect_set(bucket)).alias("buckets"))
        shingles = text_udf(
            lambda texts: to_list_array(*compute_shingle_sets(texts, self.width)),
            "array<bigint>",
        ).alias("shingles")
        return checkpoint_with_shuffle_cleanup(
            deduplicate_texts_by_id(docs)
            .join(buckets, "doc_id")
            .select("doc_id", "buckets", shingles)
        )

    def _links_to_leaders(self, candidates: DataFrame) -> DataFrame:
        """Return verified edges from each document (``b``) to the leaders (``a``) of its smallest and largest buckets."""
        other_leaders = F.array_remove("buckets.leader", F.col("doc_id"))
        leader = F.explode(
            F.array_distinct(
                F.array(
                    *(
                        F.try_element_at(other_leaders, F.lit(index))
                        for index in (1, -1)
                    )
                )
            )
        )
        members = candidates.select(
            leader.alias("a"), F.col("doc_id").alias("b"), "shingles"
        )
        candidate_pairs = members.join(
            candidates.select("doc_id", "shingles").toDF("a", "theirs"), "a"
        )
        overlap = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
        edges = candidate_pairs.filter(
            self._is_similar(overlap, F.size("shingles") + F.size("theirs"))
        )
        return checkpoint_with_shuffle_cleanup(
            edges.select(
                "a", "b", (F.col("shingles") == F.col("theirs")).alias("is_copy")
            )
        )

    def _open_postings(self, candidates: DataFrame, grouped: DataFrame) -> DataFrame:
        """Return the postings (``doc_id``, ``group``, ``bucket``) that could still produce a cross-group match."""
        postings = grouped.select(
            "doc_id", "group", F.explode("buckets").alias("bucket")
        )
        multi_group_buckets = (
            postings.groupBy("bucket")
            .agg(has_multiple_values("group").alias("is_mixed"))
            .filter("is_mixed")
        )
        postings = checkpoint_with_shuffle_cleanup(
            skew_safe_join(postings, multi_group_buckets, ["bucket"], "left_semi")
        )
        hot_postings = postings.filter(self._is_crowded())
        filtered_hot_postings = hot_postings.join(
            self._strangers(candidates, hot_postings), "doc_id", "left_anti"
        )
        return postings.filter(~self._is_crowded()).unionByName(filtered_hot_postings)

    def _strangers(self, candidates: DataFrame, hot_postings: DataFrame) -> DataFrame:
        """Return hot-bucket documents that share too few shingles with other hot-bucket groups to reach the threshold.

        A widely quoted passage fills a bucket with such false positives, and this count filter prunes them in linear
        time. Most shingles in a hot bucket are shared within a single block, so they are aggregated before the shuffle.
        """
        members = hot_postings.groupBy("doc_id", "group").agg(
            F.max("bucket").alias("largest")
        )
        members = members.join(candidates, "doc_id").withColumn(
            "size", F.size("shingles").cast("bigint")
        )
        num_blocks = F.ceil(
            F.col("largest.size")
            * (F.col("size") + DOCUMENT_OVERHEAD)
            / self.block_shingles
        )
        blocks = members.drop("buckets").withColumn(
            "part", F.pmod(F.xxhash64("doc_id"), num_blocks)
        )
        schema = members.select(
            "doc_id", "group", "size", F.get("shingles", 0).alias("shingle")
        ).schema.toNullable()
        shingle_postings = checkpoint_with_shuffle_cleanup(
            blocks.groupBy("largest", "part").applyInArrow(_count_shingles, schema)
        )
        shingle_flags = shingle_postings.groupBy("shingle").agg(
            (F.bool_or(F.isnull("group")) | has_multiple_values("group")).alias(
                "is_shared"
            )
        )
        unshared_counts = (
            skew_safe_join(
                shingle_postings,
                shingle_flags.filter("is_shared"),
                ["shingle"],
                "left_anti",
            )
            .groupBy("doc_id", "size")
            .count()
        )
        return unshared_counts.filter(
            100 * (F.col("size") - F.col("count")) < self.percent * F.col("size")
        )

    def _links_across_groups(
        self, candidates: DataFrame, grouped: DataFrame, every_pair: bool
    ) -> DataFrame:
        """Verify all cross-group document pairs that share a bucket, tile by tile."""
        members = self._open_postings(candidates, grouped).groupBy("doc_id", "group")
        members = members.agg(
            F.collect_list("bucket").alias("buckets"), F.max("bucket").alias("largest")
        )
        sizes = candidates.select(
            "doc_id", (F.size("shingles") + DOCUMENT_OVERHEAD).alias("room")
        )
        # This sort order co-locates the members of each large bucket and each group in as few blocks as possible.
        ordered = OrderedRows.of(
            checkpoint_with_shuffle_cleanup(members.join(sizes, "doc_id")),
            [],
            ["largest", "group", "doc_id"],
        )
        block = F.floor(F.col("filled") / self.block_shingles).alias("block")
        postings = ordered.running_totals(filled=F.col("room")).rows
        postings = checkpoint_with_shuffle_cleanup(
            postings.select(
                "doc_id", "group", block, F.explode("buckets").alias("bucket")
            )
        )

        def verify(tile: pa.Table) -> pa.Table:
            return pa.concat_tables(self._verify_tile(tile, every_pair))

        tiles = (
            self._visits(postings)
            .join(candidates.select("doc_id", "shingles"), "doc_id")
            .groupBy("low", "high")
        )
        return tiles.applyInArrow(verify, "a bigint, b bigint, similarity double")

    def _visits(self, postings: DataFrame) -> DataFrame:
        """Assign each document to every tile that pairs its ``block`` with a block containing a candidate match.

        Small buckets are routed per document. In a hot bucket that would produce the same target blocks many times
        over, so pairs are computed per block and all hot-bucket documents in a block are routed together.
        """
        bucket_members = F.collect_set(F.struct("block", "group")).over(
            Window.partitionBy("bucket")
        )
        target_blocks = F.array_distinct(
            F.filter("mates", lambda member: member["group"] != F.col("group"))["block"]
        )
        small_assignments = (
            postings.filter(~self._is_crowded())
            .withColumn("mates", bucket_members)
            .groupBy("doc_id", "group", "block")
        )
        small_assignments = small_assignments.agg(
            F.explode(F.array_distinct(F.flatten(F.collect_set(target_blocks)))).alias(
                "host"
            )
        )

        hot_postings = postings.filter(self._is_crowded())
        group_ranges = hot_postings.groupBy("bucket", "block").agg(
            F.min("group").alias("first"), F.max("group").alias("last")
        )
        block_pairs = skew_safe_join(
            group_ranges,
            group_ranges.toDF("bucket", "host", "first_host", "last_host"),
            ["bucket"],
        )
        block_pairs = block_pairs.filter(
            F.least("first", "first_host") != F.greatest("last", "last_host")
        )
        hot_assignments = (
            hot_postings.drop("bucket")
            .distinct()
            .join(block_pairs.select("block", "host").distinct(), "block")
        )

        tile_key = F.least("block", "host").alias("low"), F.greatest(
            "block", "host"
        ).alias("high")
        return (
            small_assignments.unionByName(hot_assignments)
            .select("doc_id", "group", "block", *tile_key)
            .distinct()
        )

    def _verify_tile(self, tile: pa.Table, every_pair: bool) -> Iterator[pa.Table]:
        """Yield a tile's matches, computing exact intersection sizes with an inverted index of the ``high`` block.

        If ``every_pair`` is false, only edges that merge two groups are emitted, so there are fewer edges than documents.
        """
        ids, groups, blocks = (
            tile[name].to_numpy().astype(np.int64)
            for name in ("doc_id", "group", "block")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        shingles, doc_indices, sizes = _flatten_shingles(tile)
        offsets = counts_to_offsets(sizes)
        index_positions = np.flatnonzero(blocks[doc_indices] == high)
        index_positions = index_positions[np.argsort(shingles[index_positions])]
        index_keys = shingles[index_positions]
        index_docs = doc_indices[index_positions]
        for row in np.flatnonzero(blocks == low):
            probe_keys = shingles[offsets[row] : offsets[row + 1]]
            starts = np.searchsorted(index_keys, probe_keys, "left")
            overlap = np.bincount(
                index_docs[
                    concat_ranges(
                        starts,
                        np.searchsorted(index_keys, probe_keys, "right") - starts,
                    )
                ],
                None,
                len(ids),
            )
            is_candidate = (groups != groups[row]) & ((ids > ids[row]) | (low != high))
            matches = np.flatnonzero(
                is_candidate & self._is_similar(overlap, sizes + sizes[row])
            )
            if len(matches) and not every_pair:
                matches = matches[np.unique(groups[matches], return_index=True)[1]]
                groups[np.isin(groups, groups[matches])] = groups[row]
            endpoints = np.minimum(ids[matches], ids[row]), np.maximum(
                ids[matches], ids[row]
            )
            similarity = overlap[matches] / (
                sizes[matches] + sizes[row] - overlap[matches]
            )
            yield pa.table([*endpoints, similarity], ["a", "b", "similarity"])
