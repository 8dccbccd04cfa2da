"""Test URL rule mining against brute force and classification against hand-written cases.

All URLs are synthetic.
"""

import random
import re
from collections import Counter
from itertools import combinations

from tests.builders import frame
from tests.support import assert_same_rows
from verandah.llm import queries, url_filter


def test_mine_rules_finds_all_minimal_rules_meeting_thresholds(spark):
    rng = random.Random(1)
    labels = {}
    for _ in range(300):
        tokens = rng.sample("abcdefghijklmnopqr", rng.choice([2, 4, 6, 8, 8, 14]))
        is_unwanted = (
            "a" in tokens or {"b", "c"} <= {*tokens} or {"d", "k", "r"} <= {*tokens}
        )
        labels[f"http:///{'/'.join(tokens)}"] = is_unwanted != (rng.random() < 0.03)
    totals, support = Counter(), Counter()
    for url, unwanted in labels.items():
        tokens = sorted(f"path:{token}" for token in re.findall(r"/(\w)", url))
        for subset in (s for size in (1, 2, 3) for s in combinations(tokens, size)):
            totals[subset] += 1
            support[subset] += unwanted
    candidates = [
        s for s in totals if support[s] >= 12 and support[s] / totals[s] >= 0.93
    ]
    minimal_rules = [
        s for s in candidates if not any({*other} < {*s} for other in candidates)
    ]
    assert {len(rule) for rule in minimal_rules} == {1, 2, 3}

    rows = [
        *labels.items(),
        *list(labels.items())[:50],
        (None, True),
        ("http:///a", None),
    ]
    examples_df = frame(spark, rows, "url string, unwanted boolean")
    rules = url_filter.mine_rules(
        examples_df, min_urls=12, min_confidence=0.93
    ).collect()
    actual = [
        (tuple(sorted(rule.combination)), rule.support, rule.confidence)
        for rule in rules
    ]
    assert_same_rows(
        actual, [(s, support[s], support[s] / totals[s]) for s in minimal_rules]
    )


def test_long_urls_with_shared_tokens_produce_one_rule(spark):
    shared_path = "/".join(f"t{n}" for n in range(3_000))
    rows = [(f"http://h/{shared_path}/longest?{n}", True) for n in range(6)] + [
        ("http://h/", False)
    ] * 2
    rules_df = url_filter.mine_rules(frame(spark, rows, "url string, unwanted boolean"))
    assert_same_rows(rules_df, [(["path:longest"], 6, 1.0)])


def test_classify_urls_uses_longest_prefix_then_falls_back_to_mined_rules(
    spark, either_plan
):
    cases = {
        "https://M.Example.ORG/es/a?x#y": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        "http://win.É.com/fr/cash": ("win.É.com", "/fr/cash", "com/fr/", "allow"),
        "http://Win.net/en/CASH-now": ("win.net", "/en/CASH-now", None, "block"),
        "http://cash.net/win": ("cash.net", "/win", None, "allow"),
        "win.example.org/es/cash": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = frame(spark, enumerate(cases), "page_id long, url string")
    rules_schema = "combination array<string>, support long, confidence double"
    rules_df = frame(spark, [(["path:cash", "host:win"], 9, 1.0)], rules_schema)
    classified_df = url_filter.classify_urls(pages_df, queries.LISTED_URLS, rules_df)
    classified_df = classified_df.drop("mined_rule", "confidence")
    assert_same_rows(
        classified_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_seed_word_in_host_overrides_rating(spark):
    urls = [
        "http://a-casino.net/",
        "http://casino.net/",
        "http://a.net/casino",
        "http://b.net/",
    ]
    ratings_df = frame(
        spark, [(0, False), (2, False), (3, None)], "page_id long, unwanted boolean"
    )
    pages_df = frame(spark, enumerate(urls), "page_id long, url string")
    labelled_df = url_filter.label_urls(pages_df, ratings_df)
    assert_same_rows(labelled_df, zip(urls, [True, True, False]))


def test_mine_rules_prunes_statistically_insignificant_rules(spark):
    rng = random.Random(2)
    noise = [(f"http://h{n % 150}/p{n}", rng.random() < 0.5) for n in range(750)]
    rows = [*noise, *((f"http://bad/q{n}", n > 0) for n in range(30))]
    examples_df = frame(spark, rows, "url string, unwanted boolean")
    assert url_filter.mine_rules(examples_df).count() > 1
    pruned_df = url_filter.mine_rules(examples_df, max_chance=0.05)
    assert_same_rows(pruned_df, [(["host:bad"], 29, 29 / 30)])
    assert url_filter.mine_rules(
        examples_df.filter("unwanted"), max_chance=0.05
    ).isEmpty()
