"""Tests for URL rules, link extraction and trust propagation, using synthetic hosts."""

import random
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows, collect_tuples
from tilth.llm.jobs import URL_RULES, read_corpus_table, url_verdicts
from tilth.llm.url_filter import (
    PropagationSettings,
    UrlRule,
    extract_host_links,
    classify_urls,
    score_hosts,
)


def make_pages_df(spark, rows: list[tuple]):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    pages_df = spark.createDataFrame(
        rows_with_ids, "page_id long, url string, html string"
    )
    return pages_df.withColumns(
        dict.fromkeys(["host", "path", "fit", "verdict", "target"], lit("extra"))
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://Shop.Example.COM/en/a?b#c",
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/?u=http://example.com/", "net", "/es/", "net/es/", "block"),
        ("http://bare.example.com?/en/", "bare.example.com", "", None, "allow"),
        ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_pages_df(spark, [(url, None) for url, *_ in cases])
    classified_df = classify_urls(
        pages_df.union(pages_df), extract_host_links(pages_df), URL_RULES
    ).drop("trust", "distrust")
    assert_same_rows(
        classified_df, [(page_id, *case[1:]) for page_id, case in enumerate(cases)] * 2
    )


def test_rules_dataframe_matches_brute_force_lookup(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, 5)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    def classify_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(matching_rules, key=lambda rule: rule.precedence, default=None)
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, "allow")
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(600)
    ]
    edge_case_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/"),
        ("maybe", "b", "/"),
        ("block", "bare", None),
    ]
    rules_df = spark.createDataFrame(
        [*map(astuple, rules * 2), *edge_case_rules],
        "verdict string, host string, path string",
    )
    rules.append(UrlRule("block", "bare"))
    urls = (
        [generate_host_and_path() for _ in range(800)]
        + [generate_host_and_path()] * 400
        + [("", ""), ("a.bare", "/x"), ("a." * 9000 + "b", "/")]
    )
    pages_df = make_pages_df(
        spark, [(f"http://{host}{path}", None) for host, path in urls]
    )
    rules_only_settings = PropagationSettings(block_share=1.0)
    classified_df = classify_urls(
        pages_df,
        extract_host_links(pages_df),
        rules_df.withColumn("domain", lit("extra")),
        rules_only_settings,
    )
    expected = [
        (page_id, *url, *classify_brute_force(*url)) for page_id, url in enumerate(urls)
    ]
    assert_same_rows(classified_df.drop("trust", "distrust"), expected)


def test_extracts_links_only_from_anchors_with_host(spark):
    html = (
        """<A class=x HREF = 'HTTP://One.test/a'><a href=//two.test><a href="/local"><a data-href="//no.test">
        <!-- <a href="//no.test"> --><script>"<a href='//no.test'>"</script><link href="//no.test">"""
        + "<a " * 50_000
    )
    links_df = extract_host_links(
        make_pages_df(spark, [("http://from.test/", html), ("http://from.test/", "")])
    )
    assert_same_rows(links_df, [("from.test", "one.test"), ("from.test", "two.test")])


def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks = {
        "good": ["cited"],
        "cited": ["spam", "far"],
        "farm": ["spam"],
        "feeder": ["farm"],
        "spam": ["victim"],
        "alone": [],
    }
    outlinks |= {"far": [], "victim": []}
    rows = [
        (
            f"http://{host}.test/",
            "".join(f'<a href="http://{target}.test/">' for target in targets),
        )
        for host, targets in outlinks.items()
    ]
    pages_df = make_pages_df(spark, rows)
    classified_df = classify_urls(
        pages_df,
        extract_host_links(pages_df),
        [UrlRule("allow", "good.test"), UrlRule("block", "spam.test")],
    )
    assert {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    } == {"spam.test", "farm.test", "feeder.test"}


def test_distrust_propagates_from_uncrawled_blocked_host(spark):
    pages_df = make_pages_df(
        spark,
        [
            ("http://farm.test/", '<a href="http://www.spam.test/">'),
            ("http://other.test/", ""),
        ],
    )
    classified_df = classify_urls(
        pages_df, extract_host_links(pages_df), [UrlRule("block", "spam.test")]
    )
    assert_same_rows(
        classified_df.select("host", "verdict"),
        [("farm.test", "block"), ("other.test", "allow")],
    )


def test_scores_match_power_series_when_skewed_host_is_salted(spark):
    rng, num_hosts, hops = random.Random(0), 30, 4
    edges = [
        (
            rng.choice([0, rng.randrange(num_hosts)]),
            rng.choice([0, rng.randrange(num_hosts)]),
        )
        for _ in range(150)
    ]
    seeds = np.zeros((num_hosts, 2))
    seeds[[0, 1], 0], seeds[[2, 3], 1] = (1.0, 0.5), (1.0, 0.25)
    adjacency = np.zeros((num_hosts, num_hosts))
    expected = []
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    for seed_scores, links in zip(seeds.T, (adjacency, adjacency.T)):
        transition = 0.85 * links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        total = sum(
            seed_scores @ np.linalg.matrix_power(transition, hop)
            for hop in range(hops + 1)
        )
        expected.append(total / total.mean())
    links = spark.createDataFrame(
        [*((str(a), str(b)) for a, b in edges), (None, "1"), ("1", "")],
        "source string, target string",
    )
    seeds_df = spark.createDataFrame(
        [(str(host), *row) for host, row in enumerate(seeds.tolist())],
        ["host", "trust", "distrust"],
    )
    scores_df = score_hosts(
        links, seeds_df, PropagationSettings(hops=hops, links_per_share=4)
    ).orderBy(col("host").cast("int"))
    assert np.array(
        collect_tuples(scores_df.select("trust", "distrust"))
    ).T == pytest.approx(np.array(expected), abs=1e-8)


def test_empty_pages_and_rules_return_no_rows(spark):
    pages_df = make_pages_df(spark, [])
    assert classify_urls(pages_df, extract_host_links(pages_df), []).collect() == []


def test_all_sample_pages_are_classified(spark, sample_dir):
    verdict_counts = dict(
        url_verdicts(spark, sample_dir).groupBy("verdict").count().collect()
    )
    assert (
        set(verdict_counts) == {"allow", "block"}
        and sum(verdict_counts.values())
        == read_corpus_table(spark, sample_dir, "pages").count()
    )
