"""Classify URLs with allow/block rules, falling back to a model trained on lexical features.

Both training and scoring use only built-in Spark expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.functions.binding import let
from gasboard.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from gasboard.llm.stages import stage

# Suffixes whose label statistics are used as features, as name -> (source column, regex).
SUFFIXES = {
    "top_domain": ("host", r"\.([^.:]+)(:\d*)?\z"),
    "extension": ("path", r"\.([^./]+)\z"),
}

# Pseudo-count that smooths each suffix's block rate toward the overall block rate.
SUFFIX_PRIOR_URLS = 20


class Rule(NamedTuple):
    """A ``verdict`` for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns parsed from ``url``.

    Both are empty if the URL is null or has no ``://``.
    """
    url, pattern = F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, pattern, 1)
    path = F.regexp_extract(url, pattern, 2)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"url": url, "host": host, "path": path})


def longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``.

    Ties go to the longer host, then to ``block`` over ``allow``. Rule hosts are case-insensitive.
    Raises ``ValueError`` for a verdict other than ``allow`` or ``block``.
    """

    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict

    def match_rule(rule: Rule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"{rule} must allow or block")
        host = rule.host.encode().lower().decode()
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        name = F.lit(host + rule.path).alias("name")
        verdict = F.lit(rule.verdict).alias("verdict")
        return F.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(name, verdict)
        )

    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )


def _count_chars(text: Column | str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def accumulate_entropy(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - let(probability, lambda p: p * F.log2(p))

    bits = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), accumulate_entropy
    )
    return F.when(text == "", 0.0).otherwise(bits)


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on ``url``, ``host`` and ``path``."""
    query = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": _count_chars("host", "."),
        "path_depth": F.regexp_count("path", F.lit("[^/]+")),
        "host_hyphens": _count_chars("host", "-"),
        "digit_ratio": _count_chars("url", string.digits)
        / F.greatest(F.length("url"), F.lit(1)),
        "entropy": entropy(F.col("url")),
        "n_parameters": F.regexp_count(query, F.lit("[^&]+")),
    }


@dataclass(frozen=True)
class _SuffixStats:
    """Counts of labelled and blocked URLs per suffix, with one table for each suffix kind."""

    tables: dict[str, DataFrame]
    blocked_share: float

    def feature_names(self) -> list[str]:
        return [
            f"{kind}_{metric}" for kind in self.tables for metric in ("use", "risk")
        ]

    def attach(self, urls: DataFrame) -> DataFrame:
        n = F.coalesce("n", F.lit(0))
        n_blocked = F.coalesce("n_blocked", F.lit(0))
        risk = (n_blocked + SUFFIX_PRIOR_URLS * self.blocked_share) / (
            n + SUFFIX_PRIOR_URLS
        )
        for kind, table in self.tables.items():
            features = {f"{kind}_use": F.log1p(n), f"{kind}_risk": risk}
            urls = (
                urls.join(table, kind, "left")
                .withColumns(features)
                .drop("n", "n_blocked")
            )
        return urls


def _with_url_features(urls: DataFrame) -> DataFrame:
    suffixes = {
        kind: F.lower(F.regexp_extract(*spec, 1)) for kind, spec in SUFFIXES.items()
    }
    return with_host_and_path(urls).withColumns(lexical_features() | suffixes)


@dataclass(frozen=True)
class UrlModel:
    suffixes: _SuffixStats
    trees: BoostedTrees

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ):
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``risk`` for each row.

        ``risk`` is the predicted probability that ``url`` should be blocked. A matching rule
        determines the verdict; without one, it is ``block`` if the risk exceeds ``threshold``
        and ``allow`` otherwise. Null URLs are treated as empty, and unseen suffixes get the
        overall block rate. Rows with null or duplicate ids are scored independently. Other
        columns are ignored, and empty input returns no rows.
        """
        features_df = self.suffixes.attach(
            _with_url_features(pages.select("page_id", "url"))
        )
        rule = longest_matching_rule(rules).alias("rule")
        risk = self.trees.probability().alias("risk")
        model_verdict = F.when(F.col("risk") > threshold, "block").otherwise("allow")
        return features_df.select("page_id", "host", "path", rule, risk).select(
            "page_id",
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            F.coalesce("rule.verdict", model_verdict).alias("verdict"),
            "risk",
        )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``url`` with a ``label``: 1 if blocked, 0 if allowed, null if no rule matches."""
    blocked = longest_matching_rule(rules)["verdict"] == "block"
    return with_host_and_path(pages.select("url")).select(
        "url", blocked.cast("int").alias("label")
    )


def train_url_model(
    labelled_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> UrlModel:
    """Train a URL classifier on all ``url`` and ``label`` rows, where 1 is block and 0 is allow.

    Rows with a null or any other label are ignored, and duplicates are kept. With no training
    examples, every URL gets a risk of 0.5.
    """
    typed_df = labelled_df.select("url", F.col("label").cast("int").alias("label"))
    features_df = _with_url_features(typed_df.filter(F.col("label").isin(0, 1)))
    train_df = stage(features_df.drop("url", "host", "path"))
    count_aggs = F.count("*").alias("n"), F.sum("label").alias("n_blocked")
    suffix_stats = _SuffixStats(
        {kind: stage(train_df.groupBy(kind).agg(*count_aggs)) for kind in SUFFIXES},
        train_df.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0],
    )
    features = [*lexical_features(), *suffix_stats.feature_names()]
    return UrlModel(
        suffix_stats,
        fit_boosted_trees(suffix_stats.attach(train_df), features, settings),
    )
