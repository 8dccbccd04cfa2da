"""Classify URLs using prefix rules and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among unwanted URLs. Their support and confidence are then
computed over all labelled URLs. Rules that meet the thresholds are matched through an inverted
index keyed on each rule's rarest token.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.llm.inputs import deduplicate_by_id
from verandah.llm.urls import url_host, url_path, url_tokens
from verandah.operators.joins import enrich
from verandah.operators.ranking import top_per_key
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize_as_table

# Words that mark a host as gambling, adult, drug-selling or advertising.
SEED_WORDS = (
    "casino",
    "poker",
    "bets",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)

_GROUP_TOKENS = 4
_RULE_SCHEMA = "combination array<string>, support long, confidence double"


def label_urls(
    pages: DataFrame, ratings: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Return `url` and `unwanted` for pages that are rated or whose host contains a seed word.

    `ratings` has `page_id` and `unwanted`. A seed word match overrides a good rating.
    """
    seed_tokens = F.lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    seed_label = F.when(F.arrays_overlap(url_tokens("url"), seed_tokens), True)
    page_labels = ratings.groupBy("page_id").agg(F.max("unwanted").alias("unwanted"))
    rated = pages.select("page_id", "url").join(page_labels, "page_id", "left")
    return rated.select(
        "url", F.coalesce(seed_label, "unwanted").alias("unwanted")
    ).dropna()


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 4,
    min_confidence: float = 0.9,
    max_tokens: int = 3,
    max_chance: float | None = None,
) -> DataFrame:
    """Mine the minimal itemsets of up to `max_tokens` tokens that predict an unwanted URL.

    Each rule has a `combination` (rarest token first), `support` (the number of matching unwanted
    URLs, at least `min_urls` and a `min_support` fraction of all labelled URLs) and `confidence`
    (the fraction of matching URLs that are unwanted). Rows with nulls are dropped. URLs are
    deduplicated, and count as unwanted if any of their rows is. Tokens that always co-occur are
    represented by the longest one.

    `max_chance` corrects for multiple testing: a rule is kept only if its probability under random
    labels, multiplied by the number of candidate itemsets of its size, is at most `max_chance`.
    See Webb, "Layered Critical Values" (2008).
    """
    examples = materialize_as_table(
        labelled_urls.select("url", "unwanted")
        .dropna()
        .groupBy("url")
        .agg(F.max(F.col("unwanted").cast("long")).alias("unwanted"))
        .select(
            F.xxhash64("url").alias("url"),
            "unwanted",
            url_tokens("url").alias("tokens"),
        )
    )
    url_count, base_rate = examples.agg(F.count("*"), F.avg("unwanted")).first()
    min_count = max(min_urls, ceil(min_support * url_count), 1)
    baskets = materialize_as_table(_find_frequent_tokens(examples, min_count))
    candidates = _mine_frequent_itemsets(
        baskets.filter("unwanted = 1"), min_count, max_tokens
    )
    if candidates is None:
        return labelled_urls.sparkSession.createDataFrame([], _RULE_SCHEMA)
    basket_counts = baskets.groupBy(F.col("ranked.token").alias("tokens")).agg(
        F.sum("unwanted").alias("unwanted"), F.count("*").alias("urls")
    )
    rules = materialize_as_table(
        _join_matching_rules(basket_counts, candidates)
        .groupBy("combination")
        .agg(
            F.expr("sum(unwanted) AS support"),
            F.expr("sum(unwanted) / sum(urls) AS confidence"),
        )
        .filter(
            (F.col("support") >= min_count) & (F.col("confidence") >= min_confidence)
        )
    )
    if max_chance is not None:
        candidate_counts = candidates.groupBy(
            F.size("combination").alias("size")
        ).count()
        rules = (
            rules.join(
                materialize_as_table(candidate_counts),
                F.size("combination") == F.col("size"),
            )
            .filter(
                _significance_score(base_rate) >= F.log(F.col("count") / max_chance)
            )
            .drop(*candidate_counts.columns)
        )
    subset_matches = _join_matching_rules(
        rules.select(F.col("combination").alias("tokens")), rules
    )
    redundant = subset_matches.filter("size(combination) < size(tokens)").selectExpr(
        "tokens AS combination"
    )
    return rules.join(redundant, "combination", "left_anti")


def classify_urls(
    pages: DataFrame, prefix_rules: Mapping[str, str], mined_rules: DataFrame
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` per page.

    `prefix_rules` maps prefixes like `example.org/news/` to `allow` or `block`. A prefix matches
    its host and all subdomains when the URL path starts with the prefix's path. The longest match
    is reported as `rule` and sets the verdict. If none matches, a page is blocked when it matches a
    mined rule; the highest-confidence one is reported. A null or malformed URL has an empty host
    and path, and is allowed.
    """
    pages = deduplicate_by_id(pages, "page_id", "url")
    best_matches = (
        _join_matching_rules(
            pages.select("page_id", url_tokens("url").alias("tokens")), mined_rules
        )
        .groupBy("page_id")
        .agg(F.max(F.struct("confidence", "support", "combination")).alias("mined"))
    )
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    enriched = enrich(parsed, best_matches, ["page_id"]).withColumn(
        "listed", _longest_prefix_match(prefix_rules)
    )
    mined_verdict = F.when(F.col("mined").isNull(), "allow").otherwise("block")
    return enriched.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
        F.array_join("mined.combination", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _longest_prefix_match(prefix_rules: Mapping[str, str]) -> Column:
    match_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule:string,verdict:string>")
    )
    for rule in sorted(prefix_rules, key=lambda rule: (-len(rule), rule)):
        if prefix_rules[rule] not in ("allow", "block"):
            raise ValueError(f"the verdict for {rule} must be allow or block")
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
        outcome = F.struct(
            F.lit(rule).alias("rule"), F.lit(prefix_rules[rule]).alias("verdict")
        )
        match_expr = match_expr.when(
            host_matches & F.col("path").startswith(slash + path), outcome
        )
    return match_expr


def _significance_score(base_rate: float) -> Column:
    """Return the negative log of the Chernoff bound on a rule's probability under random labels."""
    confidence = F.col("confidence")
    support = F.col("support")
    false_positives = support / confidence - support
    penalty = F.when(
        confidence < 1, false_positives * F.log((1 - confidence) / (1 - base_rate))
    )
    score = support * F.log(confidence / base_rate) + penalty.otherwise(0.0)
    return F.when(confidence > base_rate, score).otherwise(0.0)


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `combination` is a subset of the row's `tokens`."""
    index = rules.withColumn("token", F.col("combination")[0])
    probes = df.withColumn("token", F.explode("tokens"))
    contains_all = F.forall(
        "combination", lambda token: F.array_contains("tokens", token)
    )
    return enrich(probes, index, ["token"], "inner").filter(contains_all).drop("token")


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> DataFrame:
    """Collect each URL's tokens that meet minimum support into `ranked`, rarest first."""
    occurrences = examples.select("url", "unwanted", F.explode("tokens").alias("token"))
    token_stats = occurrences.groupBy("token").agg(
        F.count("*").alias("urls"),
        F.sum("unwanted").alias("support"),
        F.bit_xor("url").alias("company"),
    )
    longest_first = [F.length("token").desc(), "token"]
    frequent = top_per_key(
        token_stats.filter(F.col("support") >= min_count),
        ["company"],
        longest_first,
        1,
        "n",
    )
    return (
        enrich(occurrences, frequent.select("token", "urls"), ["token"], "inner")
        .groupBy("url", "unwanted")
        .agg(F.sort_array(F.collect_list(F.struct("urls", "token"))).alias("ranked"))
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame | None:
    """Return a superset of the itemsets in at least `min_count` baskets, or None if none can exist.

    FP-growth enumerates every subset of a frequent basket, regardless of size. To bound this, long
    baskets are split into groups, with one transaction per combination of `max_tokens` groups. This
    preserves every itemset of up to `max_tokens` tokens, but may overcount some.
    """
    num_groups = F.greatest(
        F.ceil(F.size("ranked") / _GROUP_TOKENS), F.lit(max_tokens)
    ).cast("int")
    expanded = baskets.selectExpr(
        "ranked", "0 AS group", "slice(ranked, 1, 0) AS items"
    )
    for remaining in reversed(range(max_tokens)):
        next_group = F.explode(F.sequence(F.col("group") + 1, num_groups - remaining))
        group_items = F.slice(
            "ranked", (F.col("group") - 1) * _GROUP_TOKENS + 1, _GROUP_TOKENS
        )
        expanded = expanded.withColumn("group", next_group).withColumn(
            "items", F.concat("items", group_items)
        )
    sortable_items = F.transform(
        "items", lambda t: F.format_string("%019d %s", t["urls"], t["token"])
    )
    transactions = materialize_as_table(expanded.select(sortable_items.alias("items")))
    if (count := transactions.count()) < min_count:
        return None
    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    model = FPGrowth(
        minSupport=(min_count - 0.5) / count, numPartitions=num_partitions
    ).fit(transactions)
    tokens = F.transform(
        F.sort_array("items"), lambda item: F.substring_index(item, " ", -1)
    )
    itemsets = model.freqItemsets.filter(F.size("items") <= max_tokens)
    return itemsets.select(tokens.alias("combination"))
