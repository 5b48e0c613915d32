"""Scan texts for secrets incrementally, using only built-in DataFrame functions.

Texts are keyed by their SHA-256 and rules by a hash of their definition. A cache stores the findings for each
(blob, rule version) pair, so a new commit, a copied file or a changed rule only requires scanning the uncached pairs.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.llm.frames import join_results
from tallyforge.sources.paths import exists


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost non-overlapping matches of a Java regex ``pattern``, which must never match an empty string.

    A match is discarded if its capture ``group`` is shorter than ``min_length``; the matched text is not rescanned.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """Hash of the fields that affect matching. Renaming ``kind`` does not change it."""
        return hashlib.sha256(
            f"{self.min_length} {self.group} {self.pattern}".encode()
        ).hexdigest()[:16]

    def matches(self, text: Column) -> Column:
        """Return an array with one struct per match.

        ``skipped`` is the gap since the previous match and ``length`` is the match length, both in code points.
        ``counts`` is true if the capture group meets ``min_length``.
        """
        full_matches, captures = (
            F.regexp_extract_all(text, F.lit(self.pattern), group)
            for group in (0, self.group)
        )
        parts = F.arrays_zip(
            F.split(text, self.pattern).alias("gap"),
            full_matches.alias("match"),
            captures.alias("value"),
        )
        return F.transform(
            F.filter(parts, lambda part: part["match"].isNotNull()),
            lambda part: F.struct(
                F.length(part["gap"]).alias("skipped"),
                F.length(part["match"]).alias("length"),
                (F.length(part["value"]) >= self.min_length).alias("counts"),
            ),
        )


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "prefixed_token", r"(?:gh[oprsu]_|glpat-|xox[abprs]-|sk_live_)[\w-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_SCAN_CACHE_SCHEMA = """
    blob string, versions array<string>,
    hits array<struct<version: string, matches: array<struct<skipped: int, length: int, counts: boolean>>>>"""


def _blob_hash() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")


class BlobScanCache:
    """Caches scan results in an append-only Parquet table in ``folder`` on shared storage.

    Only match positions are stored, never the secrets. A scan and its findings are written in the same row, so an
    interrupted run leaves no partial state and the next run resumes from there. Duplicate entries written by
    concurrent runs are deduplicated on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules

    def entries(self) -> DataFrame:
        """Return one row per scan: the ``blob`` hash, the rule ``versions`` applied to it and their ``hits``."""
        paths = [self._folder] if exists(self._spark, self._folder) else []
        return self._spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(*paths)

    def scan(self, files: DataFrame) -> DataFrame:
        """Update the cache for every ``text``, and add or replace a ``spans`` column with its findings.

        Each input row is one version of one path. All rows and columns are preserved, including duplicate rows. A span
        has a ``kind``, a ``start`` and an exclusive ``end`` in code points; spans are sorted by start, then by rule
        order. Null and empty texts have no spans, and empty input gives an empty result.
        """
        self._scan_unseen(files).write.mode("append").parquet(self._folder)
        return join_results(
            files,
            _blob_hash(),
            self._findings(),
            lambda joined: {"spans": F.coalesce(joined["spans"], F.array())},
        )

    def _scan_unseen(self, files: DataFrame) -> DataFrame:
        cached_versions = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("versions")).alias("seen"))
        )
        blobs = (
            files.select(_blob_hash(), "text")
            .dropDuplicates(["blob"])
            .join(cached_versions, "blob", "left")
        )
        missing_versions = F.array_except(
            F.lit([rule.version for rule in self._rules]), F.coalesce("seen", F.array())
        )
        pending = blobs.withColumn("versions", missing_versions).filter(
            F.size("versions") > 0
        )

        def apply_rule(rule: SecretRule) -> Column:
            has_new_match = F.array_contains("versions", rule.version) & F.col(
                "text"
            ).rlike(rule.pattern)
            matches = rule.matches(F.col("text")).alias("matches")
            return F.when(
                has_new_match, F.struct(F.lit(rule.version).alias("version"), matches)
            )

        return pending.select(
            "blob",
            "versions",
            F.array_compact(F.array(*map(apply_rule, self._rules))).alias("hits"),
        )

    def _findings(self) -> DataFrame:
        """Return the ``spans`` found in each ``blob`` by the current rules."""
        current_rules = F.array(
            *(
                F.struct(
                    F.lit(rule.version).alias("wanted"),
                    F.lit(rule.kind).alias("kind"),
                    F.lit(order).alias("order"),
                )
                for order, rule in enumerate(self._rules)
            )
        )
        matching_rule = F.inline(
            F.filter(current_rules, lambda rule: rule["wanted"] == F.col("version"))
        )
        hits = (
            self.entries()
            .select("blob", F.inline("hits"))
            .select("*", matching_rule)
            .dropDuplicates(["blob", "order"])
        )
        matches = hits.select(
            "blob", "order", "kind", F.posexplode("matches").alias("turn", "match")
        )
        end = F.sum(F.expr("match.skipped + match.length")).over(
            Window.partitionBy("blob", "order").orderBy("turn")
        )
        matches = matches.withColumn("end", end).withColumn(
            "start", F.col("end") - F.col("match.length")
        )
        sortable_span = F.struct(
            "start", "order", F.struct("kind", "start", "end").alias("span")
        )
        spans = F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
        return matches.filter("match.counts").groupBy("blob").agg(spans)
