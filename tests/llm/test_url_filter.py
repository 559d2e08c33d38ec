import random
from collections import Counter

import pytest

from orderlens.llm.queries import URL_RULES
from orderlens.llm.url_filter import UrlRule, RuleTrie, drop_blocked_urls, classify_urls
from tests.llm.corpora import count_by_columns, with_extra_columns

RULES = [UrlRule.parse(line) for line in URL_RULES]
# All URLs are fictional.
CASES = [
    (
        "https://shop.Example.NET/en/a?x=/y#z",
        "shop.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("https://example.net?to=http://a.net/", "example.net", "", None, "allow"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("://ÉX.org/fr/\n", "Éx.org", "/fr/\n", "org/fr/", "allow"),
    ("http://a.net" + "/x" * 50_000, "a.net", "/x" * 50_000, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, cases):
    return with_extra_columns(
        spark.createDataFrame(
            [(None, case[0]) for case in cases], "page_id long, url string"
        ),
        "Host",
    )


def test_classifies_edge_case_urls(spark):
    classified_df = classify_urls(pages(spark, CASES), RULES)
    assert count_by_columns(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(CASES)


def test_default_block_keeps_only_allowlisted_urls(spark):
    allowed_df = drop_blocked_urls(pages(spark, CASES), RULES, default="block")
    assert set(count_by_columns(allowed_df, "url")) == {CASES[0][:1], CASES[7][:1]}


def test_trie_matches_brute_force():
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *random_host_and_path())
        for _ in range(150)
    ]
    trie = RuleTrie(rules)
    for host, path in (random_host_and_path() for _ in range(3000)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_match = trie.longest_match(host, path)
        assert best_match in (matching_rules or [None])
        assert all(
            (len(rule.pattern), rule.verdict)
            <= (len(best_match.pattern), best_match.verdict)
            for rule in matching_rules
        )


@pytest.mark.parametrize("line", ["maybe example.com/", "block /path", "block"])
def test_rejects_malformed_rules(line):
    with pytest.raises(ValueError):
        UrlRule.parse(line)


def test_empty_table(spark):
    assert classify_urls(pages(spark, []), []).select("verdict").collect() == []
