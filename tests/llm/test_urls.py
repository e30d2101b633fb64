"""Tests for URL rule matching. All URLs are synthetic."""

import random
import re

import pytest

from coinweir.llm.queries import URL_RULES
from coinweir.llm.urls import apply_url_rules, create_rule_table
from tests.builders import make_df
from tests.compare import to_multiset

RULES_SCHEMA = "verdict string, host string, path string"

CASES = [
    ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
    (
        "HTTP://A.B.Example.ORG/en/15?x=/#y",
        "a.b.example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://example.org/es", "example.org", "/es", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("https://example.org.net/es/", "example.org.net", "/es/", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("://com/de/#/fr/", "com", "/de/", "com/de/", "block"),
    (
        "x://É.com/fr/\nhttp://a.com/de/",
        "É.com",
        "/fr/\nhttp://a.com/de/",
        "com/fr/",
        "allow",
    ),
    (
        "x://" + "a." * 5000 + "com/de/" + "b" * 50_000,
        "a." * 5000 + "com",
        "/de/" + "b" * 50_000,
        "com/de/",
        "block",
    ),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def reference_rule_match(url: str, rules: list[tuple], default_verdict: str) -> tuple:
    host, path = re.match("http://([^/]*)(.*)", url).groups()
    matches = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matches, default=(default_verdict, None))
    return url, host, path, rule, verdict


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = make_df(spark, "url string", [case[:1] for case in CASES * 2])
    assert to_multiset(
        apply_url_rules(pages_df, create_rule_table(spark, URL_RULES))
    ) == to_multiset(CASES * 2)


@pytest.mark.parametrize("limit", ["-1", "1000000"], ids=["shuffled", "broadcast"])
def test_matches_brute_force_with_hash_prefix_collisions_and_tied_rules(
    spark, setting, limit
):
    setting("spark.coinweir.broadcastLimitBytes", limit)
    rng = random.Random(1)

    def make_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(3, 4)) for _ in range(300)
    ]
    urls = ["http://" + "".join(make_host_and_path(5, 7)) for _ in range(1500)]
    pages_df = make_df(spark, "url string", list(zip(urls)))
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, rules), "block", prefix_bytes=1
    )
    assert to_multiset(result_df) == to_multiset(
        [reference_rule_match(url, rules, "block") for url in urls]
    )


def test_handles_incomplete_rules_and_empty_rule_table(spark):
    pages_df = make_df(
        spark, "url string", [("http://a.net",), ("http://b.net/",), (None,)]
    )
    rules = [("block", "A.net", None), (None, "b.net", "/"), ("maybe", "b.net", "/")]
    rules += [("block", None, ""), ("block", "", "")]
    result_df = apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, rules)).select(
        "host", "rule", "verdict"
    )
    assert to_multiset(result_df) == to_multiset(
        [("a.net", "a.net", "block"), ("b.net", None, "allow"), ("", None, "allow")]
    )
    no_rules_df = apply_url_rules(pages_df, create_rule_table(spark, []), "block")
    assert to_multiset(no_rules_df.select("rule", "verdict")) == to_multiset(
        [(None, "block")] * 3
    )
