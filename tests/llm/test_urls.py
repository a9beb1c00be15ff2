"""Tests for URL filtering by site rules and a weighted vocabulary. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df
from tests.support import create_df, collect_tuples
from thumbscope.llm.queries import SITE_RULES
from thumbscope.llm.urls import Rule, UrlVocabulary, classify_urls


def pages(spark, urls):
    return create_documents_df(
        spark, enumerate(urls), "host", "verdict", schema="page_id long, url string"
    )


def test_applies_longest_matching_rule_and_falls_back_to_vocabulary(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/casino": ("", "", None, "block"),
        "http://A.Example.ORG/en/1x?q=/#": (
            "a.example.org",
            "/en/1x",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/casino": (
            "notexample.org",
            "/es/casino",
            "org/",
            "allow",
        ),
        "http://org?x=a://b.com/de/": ("org", "", None, "allow"),
        "://É.xcom/de/\n#x": ("É.xcom", "/de/\n", None, "allow"),
        "ftp://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://CASINO24.net": ("casino24.net", "", None, "block"),
        "http://a.net/%70orn": ("a.net", "/%70orn", None, "block"),
        "http://essex.net/specialist": ("essex.net", "/specialist", None, "allow"),
        "http://cheap.net/cheap-cheap": ("cheap.net", "/cheap-cheap", None, "allow"),
        "http://cheap.net/?pills": ("cheap.net", "/", None, "block"),
        "http://a.net/free-prize": ("a.net", "/free-prize", None, "allow"),
        "http://a.net/win-free-prize": ("a.net", "/win-free-prize", None, "block"),
        "http://a.net?" + "z" * 2_000_000 + "&xxx": ("a.net", "", None, "block"),
    }
    classified_df = classify_urls(pages(spark, [*expected, ""]), SITE_RULES)
    rows = collect_tuples(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in rows] == [*expected.values(), expected[""]]


def test_block_rule_wins_ties_and_empty_inputs_are_accepted(spark):
    rules = [Rule("allow", "a.net"), Rule("block", "a.net")]
    empty_vocabulary = UrlVocabulary((), {})
    classified_df = classify_urls(
        pages(spark, ["x://a.net/", "x://casino.net/"]), rules, empty_vocabulary
    )
    assert collect_tuples(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]
    assert collect_tuples(classify_urls(pages(spark, []))) == []


def test_large_rule_table_matches_brute_force(spark, either_join):
    rng = random.Random(1)

    def random_address(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randrange(max_parts))
        )

    rules = [(rng.choice(["allow", "block"]), *random_address(3)) for _ in range(25)]
    blocklist_df = spark.range(100_000).selectExpr(
        "'block'", "concat('Site', id, '.net')", "'/'"
    )
    rules_df = create_df(
        spark, [*rules, (None, "a", "")], "verdict string, host string, path string"
    )
    addresses = [random_address(4) for _ in range(300)] + [
        ("www.site777.net", "/x"),
        ("mysite7.net", "/"),
    ]

    def brute_force_classify(host: str, path: str) -> tuple:
        matches = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in [*rules, ("block", "site777.net", "/")]
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matches, default=(0, "allow", None))[1:]

    classified_df = classify_urls(
        pages(spark, [f"x://{h}{p}" for h, p in addresses]),
        rules_df.union(blocklist_df),
    )
    rows = collect_tuples(classified_df, "page_id", "verdict", "rule")
    assert [row[1:] for row in rows] == [
        brute_force_classify(*address) for address in addresses
    ]


def test_vocabulary_loads_from_table_and_benign_urls_are_allowed(spark):
    terms = [
        ("Scam", 1.0),
        ("win", 0.5),
        ("win", 0.25),
        ("cash", 0.5),
        (None, 1.0),
        ("", 1.0),
    ]
    vocabulary = UrlVocabulary.from_table(
        create_df(spark, terms, "term string, weight double")
    )
    assert vocabulary == UrlVocabulary(["scam"], {"win": 0.5, "cash": 0.5})
    benign_sites = [
        "cheap-farm.net",
        "sussex.ac.uk",
        "alphabet.org/adult-education",
        "hot-track.fm",
    ]
    classified_df = classify_urls(
        pages(spark, [f"https://{site}" for site in benign_sites])
    )
    assert set(collect_tuples(classified_df, "verdict")) == {("allow",)}


@given(st.text("ab-1/", max_size=20))
def test_automaton_matches_per_term_regex_search(url):
    terms = ["a", "ab", "bab", "a-b", "b-a"]
    actual = UrlVocabulary(terms[:2], dict.fromkeys(terms[2:], 0.5)).hits(url)
    expected = [term for term in terms if re.search(f"(?<![ab]){term}(?![ab])", url)]
    assert actual == sorted((term, term in terms[:2]) for term in expected)
