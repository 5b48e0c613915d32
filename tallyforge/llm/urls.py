"""Classify URLs by a list of host and path rules, falling back to association rules mined from labelled URLs."""

import math
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import join_results, checkpoint_with_shuffle_cleanup
from tallyforge.operators.joins import skew_safe_join
from tallyforge.runtime import get_parallelism

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and a ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and a ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct lowercase alphabetic tokens, prefixed by URL component, e.g. ``host:shop`` or ``path:cart``."""

    def tokenize_part(group: int, name: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_part(1, "host"),
                tokenize_part(2, "path"),
                tokenize_part(3, "query"),
            )
        )
    )


def _match_mined_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``mined`` rule that is a subset of its ``tokens``, using a broadcast inverted index.

    Each rule is indexed only by its first token, which is its least frequent.
    """
    index = rules.select(
        F.col("tokens")[0].alias("token"), F.struct("*").alias("mined")
    )
    candidates = baskets.withColumn("token", F.explode("tokens")).join(
        F.broadcast(index), "token"
    )
    return candidates.filter(
        F.size(F.array_except("mined.tokens", "tokens")) == 0
    ).drop("token")


def _collect_tokens_rarest_first() -> Column:
    return F.sort_array(F.collect_list(F.struct("uses", "token")))["token"].alias(
        "tokens"
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("support", "uses")]


def _find_frequent_tokens(postings: DataFrame, min_count: int) -> DataFrame:
    """Return one representative ``token`` per group of equivalent frequent tokens (``twins``).

    Tokens are equivalent if they occur in exactly the same URLs, as determined by a 128-bit digest.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "url")) for seed in range(2))
    ).alias("digest")
    token_stats = (
        postings.groupBy("token")
        .agg(*_count_aggregates(), digest)
        .filter(F.col("support") >= min_count)
    )
    token_groups = token_stats.groupBy("support", "uses", "digest")
    return token_groups.agg(
        F.min("token").alias("token"),
        F.collect_list(F.struct("uses", "token")).alias("twins"),
    )


def _mine_short_url_itemsets(
    short_urls: DataFrame, baskets: DataFrame, token_stats: DataFrame, min_count: int
) -> DataFrame:
    """Mine frequent itemsets from ``short_urls`` with FP-growth, then count them across all ``baskets``."""
    if (count := short_urls.count()) < min_count:
        return baskets.limit(0)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / count,
        numPartitions=get_parallelism(short_urls.sparkSession),
    )
    itemsets = fp_growth.fit(
        short_urls.select(F.col("tokens").alias("items"))
    ).freqItemsets.filter(F.size("items") > 1)
    itemset_tokens = itemsets.select("items", F.explode("items").alias("token")).join(
        token_stats, "token"
    )
    candidates = (
        itemset_tokens.groupBy("items")
        .agg(_collect_tokens_rarest_first())
        .select("tokens")
    )
    return (
        _match_mined_rules(baskets, candidates)
        .groupBy("mined.tokens")
        .agg(*_count_aggregates())
    )


def _mine_long_url_itemsets(
    baskets: DataFrame,
    token_stats: DataFrame,
    min_count: int,
    is_long: Column,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Mine potentially minimal frequent itemsets from long blocked URLs level-wise, counted across all ``baskets``.

    An itemset is not extended if it meets the confidence threshold or occurs in no basket that does. It is also pruned
    if one of its tokens excludes no additional allowed URL: any superset is at least as confident without that token.
    """
    is_long_blocked = is_long & (F.col("support") > 0)
    allowed_count = F.col("uses") - F.col("support")
    suffix_tokens = F.slice(
        "tokens",
        F.array_position("tokens", F.element_at("mined.tokens", -1)) + 1,
        F.size("tokens"),
    )
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))

    seed_tokens = token_stats.join(
        baskets.filter(is_long_blocked)
        .select(F.explode("tokens").alias("token"))
        .distinct(),
        "token",
    )
    frontier = seed_tokens.select(F.array("token").alias("tokens"), "support", "uses")
    while not frontier.isEmpty():
        candidates = _match_mined_rules(baskets, frontier.select("tokens")).withColumn(
            "next", F.explode(suffix_tokens)
        )
        candidates = candidates.groupBy(
            F.array_append("mined.tokens", F.col("next")).alias("tokens")
        )
        candidates = candidates.agg(
            *_count_aggregates(),
            (F.bool_or(is_long_blocked) & F.bool_or(is_confident)).alias(
                "is_promising"
            ),
        )
        candidates = candidates.filter(
            F.col("is_promising") & (F.col("support") >= min_count)
        )
        subset_counts = frontier.select(
            F.col("tokens").alias("subset"), allowed_count.alias("allowed_in_subset")
        )
        candidates = candidates.withColumn("subset", F.explode(subsets)).join(
            subset_counts, "subset"
        )
        candidates = (
            candidates.filter(allowed_count < F.col("allowed_in_subset"))
            .groupBy(*baskets.columns)
            .count()
        )
        candidates = checkpoint_with_shuffle_cleanup(
            candidates.filter(F.col("count") == F.size("tokens")).drop("count")
        )
        yield candidates
        frontier = candidates.filter(~is_confident)


def _expand_equivalent_tokens(rules: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its tokens' equivalence groups (``twins``)."""
    max_rule_size = rules.agg(F.max(F.size("tokens"))).first()[0] or 1
    rule_tokens = skew_safe_join(
        rules.withColumn("token", F.explode("tokens")),
        token_stats.select("token", "twins"),
        ["token"],
    )
    rules = rule_tokens.groupBy(*rules.columns).agg(
        F.collect_list("twins").alias("choices")
    )
    for i in range(max_rule_size):
        rules = rules.withColumn(f"choice_{i}", F.explode_outer(F.get("choices", i)))
    selected_tokens = F.array_compact(
        F.array(*(f"choice_{i}" for i in range(max_rule_size)))
    )
    return rules.select(
        F.sort_array(selected_tokens)["token"].alias("tokens"), "support", "uses"
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_urls: int = 5,
    min_confidence: float = 0.9,
    long_above: int = 10,
) -> DataFrame:
    """Mine all association rules that predict a ``url`` is ``blocked``, as ``tokens``, ``support`` and ``confidence``.

    A rule must match at least the fraction ``min_support`` of blocked URLs, and at least ``min_urls`` of them. Of the
    labelled URLs it matches, at least the fraction ``min_confidence`` must be blocked. Supersets of a rule are pruned.

    A URL with n frequent tokens has 2^n frequent subsets. To limit the search, tokens that form a rule on their own are
    excluded from larger itemsets, and tokens that always co-occur are merged. URLs that still have more than
    ``long_above`` tokens are mined level-wise; a rule that matches none of them has all its support in the remaining
    URLs, where FP-growth finds it. The result does not depend on ``long_above``.

    Rows with a null URL or label are ignored. URLs are deduplicated, and treated as blocked if their labels conflict.
    The result is empty if there are no blocked URLs.
    """
    urls = labelled_urls.dropna(subset=["url", "blocked"]).groupBy("url")
    urls = checkpoint_with_shuffle_cleanup(
        urls.agg(
            F.bool_or("blocked").cast("int").alias("support"), F.lit(1).alias("uses")
        )
    )
    min_count = max(
        math.ceil(min_support * urls.filter("support > 0").count()), min_urls, 1
    )
    confidence = F.col("support") / F.col("uses")
    is_confident = confidence >= min_confidence
    is_long = F.size("tokens") > long_above

    postings = urls.withColumn("token", F.explode(url_tokens("url")))
    token_stats = checkpoint_with_shuffle_cleanup(
        _find_frequent_tokens(postings, min_count)
    )
    candidate_postings = skew_safe_join(
        postings.drop("uses"),
        token_stats.filter(~is_confident).select("token", "uses"),
        ["token"],
    )
    url_baskets = (
        candidate_postings.groupBy("url", "support")
        .agg(_collect_tokens_rarest_first())
        .filter(F.size("tokens") > 1)
    )
    url_baskets = checkpoint_with_shuffle_cleanup(
        url_baskets.select("tokens", "support", F.lit(1).alias("uses"))
    )
    baskets = checkpoint_with_shuffle_cleanup(
        url_baskets.groupBy("tokens").agg(*_count_aggregates())
    )

    itemset_counts = [
        token_stats.select(F.array("token").alias("tokens"), "support", "uses"),
        _mine_short_url_itemsets(
            url_baskets.filter("support > 0").filter(~is_long),
            baskets,
            token_stats,
            min_count,
        ),
        *_mine_long_url_itemsets(
            baskets, token_stats, min_count, is_long, is_confident
        ),
    ]
    rules = checkpoint_with_shuffle_cleanup(
        reduce(DataFrame.union, itemset_counts).filter(is_confident).distinct()
    )
    redundant = _match_mined_rules(rules.select("tokens"), rules).filter(
        F.size("mined.tokens") < F.size("tokens")
    )
    rules = _expand_equivalent_tokens(
        checkpoint_with_shuffle_cleanup(rules.join(redundant, "tokens", "left_anti")),
        token_stats,
    )
    return checkpoint_with_shuffle_cleanup(
        rules.select("tokens", "support", confidence.alias("confidence"))
    )


def match_list_rules(pages: DataFrame, list_rules: DataFrame) -> DataFrame:
    """Return the rule and verdict for each distinct ``url`` matching ``list_rules`` (``host``, ``path``, ``verdict``).

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest rule takes
    precedence, and block rules win ties. Rules with a null field are ignored.
    """
    list_rules = list_rules.select("host", "path", "verdict").dropna()
    max_depth = list_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("own", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    hosts = pages.select("url", url_host("url").alias("own")).select(
        "url", F.explode(domains).alias("host")
    )
    matches = hosts.join(list_rules, "host").filter(
        url_path("url").startswith(F.col("path"))
    )
    matches = matches.withColumn("rule", F.concat("host", "path"))
    longest_matches = matches.groupBy("url").agg(
        F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("longest")
    )
    return longest_matches.select("url", "longest.rule", "longest.verdict")


def classify_urls(
    pages: DataFrame, list_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``url``, adding or replacing ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    ``list_rules`` take precedence (see ``match_list_rules``). If none matches, a URL is blocked when it contains all
    tokens of a rule from ``mine_block_rules``, and allowed otherwise. ``mined_rule`` is the highest-confidence match.

    A null URL or one without ``://`` has an empty host and path and is allowed. Duplicate rows and all other columns
    are preserved, and empty input gives an empty result.
    """
    mined_matches = _match_mined_rules(
        pages.select("url", url_tokens("url").alias("tokens")), mined_rules
    ).groupBy("url")
    mined_matches = mined_matches.agg(
        F.max(F.struct("mined.confidence", "mined.support", "mined.tokens")).alias(
            "mined"
        )
    )
    best_matches = match_list_rules(pages, list_rules).join(
        mined_matches, "url", "full"
    )

    def build_output_columns(joined: Column) -> dict[str, Column]:
        mined_verdict = F.when(joined["mined"].isNull(), "allow").otherwise("block")
        return {
            "host": url_host("url"),
            "path": url_path("url"),
            "rule": joined["rule"],
            "verdict": F.coalesce(joined["verdict"], mined_verdict),
            "mined_rule": F.array_join(F.sort_array(joined["mined"]["tokens"]), " "),
        }

    return join_results(pages, F.col("url"), best_matches, build_output_columns)
