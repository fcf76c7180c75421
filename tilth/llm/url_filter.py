"""Filter URLs using allow and block rules, plus trust and distrust scores propagated over the host graph.

Trust is personalised PageRank seeded from the allowed hosts (TrustRank; Gyöngyi et
al., 2004). Distrust is seeded from the blocked hosts and follows links in reverse, since a host that
links to spam is suspect (Krishnan and Raj, 2006).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    max_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tilth.operators.lookups import join_salted
from tilth.workspace import Scratch, materialise

# Captures the host in an anchor's href, if any. Also matches scripts and comments, so anchors inside them are skipped.
ANCHOR_HOST_PATTERN = (
    r"(?is)<(?:script\b.*?(?:</script|\z)|!--.*?(?:-->|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def precedence(self) -> tuple:
        """Sort key for resolving conflicts: the matching rule with the highest value wins."""
        return len(self.host + self.path), len(self.host), self.verdict == "block"


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation parameters and blocking thresholds.

    Scores propagate for up to ``hops`` links, scaled by ``damping`` at each hop. A host is blocked if its
    distrust exceeds ``block_share`` of its combined trust and distrust, and is at least
    ``min_distrust`` times the mean across hosts. To limit skew, one task processes at most about
    ``links_per_share`` links of any host.
    """

    damping: float = 0.85
    hops: int = 20
    block_share: float = 2 / 3
    min_distrust: float = 0.1
    links_per_share: int = 100_000


def classify_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return each page's page_id, host, path, matching ``rule``, ``verdict``, and host ``trust`` and ``distrust``.

    The longest matching rule wins; ties go to the longer host, then to block. If no rule matches, the
    host's scores determine the verdict, and a host with no score is allowed. A host's trust and distrust
    seeds are the fractions of its pages that the rules allow and block; an uncrawled link target is
    seeded from its root path. ``links`` has ``source`` and ``target`` hosts, as from ``extract_host_links``.

    A short list of rules is evaluated during the page scan. Pass a large rule set, such as a public blocklist,
    as a DataFrame of ``verdict``, ``host`` and ``path``, which is joined and can be any size. In that case a null
    path defaults to ``/``, and rows with no host or a verdict other than allow or block are ignored.

    A url that is null or lacks ``://`` has an empty host and path. Every row is returned, including duplicates
    and rows with a null id. Other columns are ignored, and an empty input gives an empty result.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    pages_with_rules = materialise(_with_matching_rule(parsed, rules, "page_id"))
    verdict_rates = [
        avg(col("fit.verdict").eqNullSafe(verdict).cast("int"))
        for verdict in ("allow", "block")
    ]
    links = materialise(links.select("source", "target").distinct())
    crawled = pages_with_rules.groupBy("host").agg(*verdict_rates)
    root_urls = (
        links.filter("target != ''")
        .select(col("target").alias("host"), lit("/").alias("path"))
        .distinct()
    )
    linked = (
        _with_matching_rule(root_urls, rules, "host")
        .groupBy("host")
        .agg(*verdict_rates)
    )
    seeds = materialise(
        crawled.union(linked.join(crawled, "host", "left_anti")).toDF(
            "host", "trust", "distrust"
        )
    )
    scored_pages = join_salted(
        pages_with_rules, score_hosts(links, seeds, propagation), ["host"], "page_id"
    )
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", when(col("blocked"), "block"), lit("allow")).alias(
            "verdict"
        ),
        "trust",
        "distrust",
    )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` hosts from the anchors in ``html``, skipping relative (same-host) links."""
    targets = array_remove(
        array_distinct(regexp_extract_all("html", lit(ANCHOR_HOST_PATTERN), 1)), ""
    )
    links = pages.select(
        url_host("url").alias("source"), explode(targets).alias("target")
    )
    return links.withColumn("target", _ascii_lower(col("target")))


def score_hosts(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute each host's ``trust``, ``distrust`` and ``blocked`` flag. Each score is normalised to mean 1 if seeded.

    ``seeds`` has one row per host with its initial weights. Links are deduplicated, and self-loops
    and links with a null or empty endpoint are dropped.
    """
    edges = links.filter("source != target AND source != '' AND target != ''").select(
        "source", "target"
    )
    seed_mass = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (trusting, mass)",
    )
    mass_sums = (
        F.sum(when(col("trusting") == is_trust, col("mass")).otherwise(0.0))
        for is_trust in (True, False)
    )
    with Scratch(links.sparkSession) as scratch:
        edges = scratch.store(edges.distinct())
        propagated = _propagate_scores(
            edges, seed_mass.filter("mass > 0"), propagation, scratch
        )
        all_hosts = seeds.select("host").union(
            edges.select(explode(array("source", "target")))
        )
        host_scores = (
            propagated.unionByName(all_hosts, allowMissingColumns=True)
            .groupBy("host")
            .agg(*mass_sums)
        )
        host_scores = materialise(host_scores.toDF("host", "trust", "distrust"))
    # Normalising compensates for the mass lost at dangling nodes, equivalent to teleporting it back to the seeds.
    means = host_scores.agg(avg("trust"), avg("distrust")).first()
    trust, distrust = (
        F.round(col(name) / (mean or 1.0), 9)
        for name, mean in zip(("trust", "distrust"), means)
    )
    is_blocked = (distrust > propagation.block_share * (trust + distrust)) & (
        distrust >= propagation.min_distrust
    )
    return host_scores.withColumns(
        {"trust": trust, "distrust": distrust, "blocked": is_blocked}
    )


def _propagate_scores(
    edges: DataFrame,
    seed_mass: DataFrame,
    propagation: PropagationSettings,
    scratch: Scratch,
) -> DataFrame:
    """Return the mass at each host after 0, 1, 2, ... hops. Trust and distrust are propagated in the same joins."""
    node_keys = ["trusting", "host"]
    transitions = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (trusting, host, next)"
    )
    degrees = transitions.groupBy(node_keys).agg(count("*").alias("degree"))
    degrees = scratch.store(
        degrees.withColumn("shares", ceil(col("degree") / propagation.links_per_share))
    )
    # Salt the edges of high-degree hosts. Each edge stores its destination's salt count, so a hop is a single join.
    transitions = join_salted(transitions, degrees, node_keys, "next").select(
        *node_keys, pmod(xxhash64("next"), "shares").alias("share"), "next", "degree"
    )
    salt_counts = degrees.select("trusting", col("host").alias("next"), "shares")
    transitions = scratch.store(
        join_salted(
            scratch.store(transitions),
            salt_counts,
            ["trusting", "next"],
            "host",
            "left",
        )
    )
    frontiers = [
        scratch.store(seed_mass.join(degrees.drop("degree"), node_keys, "left"))
    ]
    while len(frontiers) <= propagation.hops and not frontiers[-1].isEmpty():
        salted = frontiers[-1].select(
            *node_keys,
            "mass",
            explode(sequence(lit(0), col("shares") - 1)).alias("share"),
        )
        incoming = salted.join(transitions, [*node_keys, "share"]).groupBy(
            "trusting", col("next").alias("host"), "shares"
        )
        contribution = col("mass") * propagation.damping / col("degree")
        frontiers.append(scratch.store(incoming.agg(F.sum(contribution).alias("mass"))))
    return reduce(DataFrame.unionByName, frontiers)


def _with_matching_rule(
    urls: DataFrame, rules: Sequence[UrlRule] | DataFrame, salt_by: str
) -> DataFrame:
    """Add a ``fit`` column with the winning rule and its verdict for each host and path, or null if none matches."""
    if not isinstance(rules, DataFrame):
        return urls.withColumn("fit", _longest_matching_rule(rules))
    urls = materialise(urls)
    return join_salted(
        urls, _look_up_rules(urls, rules), ["host", "path"], salt_by, "left"
    )


def _look_up_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the winning rule as ``fit`` for each distinct host and path that has a match, using equi-joins.

    Paths are truncated only to the prefix lengths used by the rules for their host's domains. A site with a million
    pages and a million rules therefore needs a few lookups per page rather than a cross join of pages and rules.
    """
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    grouped_rules = valid_rules.groupBy(
        col("host").alias("domain"), coalesce("path", lit("/")).alias("prefix")
    )
    with Scratch(urls.sparkSession) as scratch:
        rules = scratch.store(grouped_rules.agg(F.max("verdict").alias("verdict")))
        urls = scratch.store(urls.select("host", "path").distinct())
        max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
        domains = expr(
            f"transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels))"
        )
        hosts = (
            urls.select("host")
            .distinct()
            .withColumn("domain", explode(array_distinct(domains)))
        )
        prefix_lengths = rules.select(
            "domain", length("prefix").alias("cut")
        ).distinct()
        urls_with_lengths = join_salted(
            urls,
            join_salted(hosts, prefix_lengths, ["domain"], "host"),
            ["host"],
            "path",
        )
        prefixes = scratch.store(
            urls_with_lengths.filter("cut <= length(path)").withColumn(
                "prefix", left("path", "cut")
            )
        )
        matches = join_salted(
            prefixes, rules, ["domain", "prefix"], concat("host", "path")
        )
        rule = concat("domain", "prefix")
        precedence = struct(length(rule), length("domain"))
        best_match = max_by(struct(rule.alias("rule"), "verdict"), precedence)
        return materialise(matches.groupBy("host", "path").agg(best_match.alias("fit")))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: rule.precedence, reverse=True):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
    return best_match


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
