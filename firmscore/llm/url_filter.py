"""Filter pages by URL rules and host graph propagation, using only DataFrame operations.

Trust propagates from trusted hosts along their outgoing links, as personalised PageRank (Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust propagates from blocked hosts to the hosts that link to
them (Krishnan and Raj, 2006). A host is blocked when distrust minus trust reaches a threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
)

from firmscore.llm.rows import ascii_lower
from firmscore.operators.frames import union_all
from firmscore.operators.joins import join_many_to_one
from firmscore.sources.workspace import frugal_scratch, materialize

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate gambling, pornography, drug sales, advertising or spam.
BLOCKED_HOST_WORDS = tuple(
    "ads adult bets betting casino gambling pills porn spam xxx".split()
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_PROPAGATION_TYPES = ("trust", "distrust")


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFilter:
    """Classifies pages by the longest matching rule, falling back to their host's trust scores.

    Blocked seeds are hosts whose name contains one of `blocked_words`, or whose pages are mostly
    blocked by `rules`. Trusted seeds are the other hosts whose pages are mostly allowed by `rules`.

    Each seed starts with a mass of 1. Every iteration propagates a `damping` fraction of the mass
    received, until the remaining fraction falls below `tolerance`. The scores are therefore
    personalised PageRank in units of one seed, which makes `threshold` independent of graph size.
    """

    rules: Sequence[UrlRule] = ()
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS
    damping: float = 0.85
    tolerance: float = 0.01
    threshold: float = 0.1

    def __post_init__(self) -> None:
        if not (0 < self.damping < 1 and 0 < self.tolerance < 1):
            raise ValueError("damping and tolerance must lie between 0 and 1")

    def judge(self, pages: DataFrame) -> DataFrame:
        """Classify each page as allowed or blocked.

        Returns `page_id`, `host`, `path`, the matching `rule` if any, `verdict`, `trust` and
        `distrust`. `pages` must have `page_id`, `url` and `html`; other columns are ignored.

        A URL that is null or lacks `://` gets an empty host and path, is excluded from the graph,
        and is allowed. A null `html` has no links. Ties in rule length go to the first rule. Every
        row is classified, including duplicates and null ids. Empty input gives an empty result.
        """
        parsed_pages = self._with_rules(pages)
        host_scores = self.propagate(
            extract_host_links(parsed_pages), self._seeds(parsed_pages)
        )
        scored_pages = join_many_to_one(
            parsed_pages.drop("html"), host_scores, "host", "left"
        ).fillna(0, _PROPAGATION_TYPES)
        is_distrusted = col("distrust") - col("trust") >= self.threshold
        verdict = coalesce("rule.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
        return scored_pages.select(
            "page_id",
            "host",
            "path",
            "rule.rule",
            verdict.alias("verdict"),
            *_PROPAGATION_TYPES,
        )

    def propagate(self, links: DataFrame, seeds: DataFrame) -> DataFrame:
        """Compute `trust` and `distrust` for every `host` that either flow reaches.

        `links` holds distinct (`host`, `target`) pairs. `seeds` holds a `host` and its `flow`,
        which is "trust" or "distrust". Both flows are propagated in the same joins.
        """
        with frugal_scratch(links.sparkSession, "host-graph") as scratch:
            edges = scratch.materialize(
                _build_propagation_edges(scratch.materialize(links))
            )
            frontiers = [
                scratch.materialize(
                    seeds.select("flow", "host", lit(1.0).alias("mass"))
                )
            ]
            for _ in range(math.ceil(math.log(self.tolerance, self.damping))):
                propagated_mass = F.sum(col("mass") * self.damping / col("degree"))
                frontier = scratch.materialize(
                    edges.join(frontiers[-1], ["flow", "host"])
                    .groupBy("flow", col("target").alias("host"))
                    .agg(propagated_mass.alias("mass"))
                )
                if frontier.isEmpty():
                    break
                frontiers.append(frontier)
            totals = (
                union_all(frontiers)
                .groupBy("host")
                .pivot("flow", list(_PROPAGATION_TYPES))
                .sum("mass")
            )
            return materialize(totals.fillna(0), "host-standing")

    def _with_rules(self, pages: DataFrame) -> DataFrame:
        url = coalesce(col("url").cast("string"), lit(""))
        parsed_pages = pages.select(
            "page_id",
            "html",
            ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        rule_matches = [
            when(
                rule.fits(col("host"), col("path")),
                struct(
                    lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(self.rules, key=lambda rule: -len(str(rule)))
        ]
        null_rule = lit(None).cast("struct<rule: string, verdict: string>")
        return parsed_pages.withColumn("rule", coalesce(*rule_matches, null_rule))

    def _seeds(self, parsed_pages: DataFrame) -> DataFrame:
        def is_majority(verdict: str) -> Column:
            return 2 * count_if(col("rule.verdict") == verdict) > count("*")

        blocked_words = lit(list(self.blocked_words)).cast("array<string>")
        has_blocked_word = arrays_overlap(split("host", "[^a-z]+"), blocked_words)
        flow = when(has_blocked_word | is_majority(BLOCK), "distrust").when(
            is_majority(ALLOW), "trust"
        )
        return (
            parsed_pages.filter("host != ''")
            .groupBy("host")
            .agg(flow.alias("flow"))
            .dropna()
        )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`host`, `target`) links from page `html`, excluding same-host links."""
    targets = regexp_extract_all(col("html").cast("string"), lit(_LINKED_HOST_PATTERN))
    return (
        pages.select("host", explode(array_distinct(targets)).alias("target"))
        .withColumn("target", ascii_lower(col("target")))
        .filter("host != '' AND host != target")
        .distinct()
    )


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build forward trust edges and reversed distrust edges, each with its source's out-degree."""
    forward_edges = links.select(lit("trust").alias("flow"), "host", "target")
    edges = forward_edges.union(links.select(lit("distrust"), "target", "host"))
    keyed_edges = edges.withColumn("start", concat_ws(" ", "flow", "host"))
    out_degrees = keyed_edges.groupBy("start").agg(count("*").alias("degree"))
    return join_many_to_one(keyed_edges, out_degrees, "start").drop("start")
