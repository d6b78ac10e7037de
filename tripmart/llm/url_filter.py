"""Verdicts on web addresses: stated rules, and association rules where those are silent.

The addresses that a stated rule decides are labels. FP-growth finds combinations of address
tokens (parts of the host and path, file type, parameters) that come with one label far
more often than with the other. These combinations judge the addresses without a stated rule.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, write_and_read


@dataclass(frozen=True)
class UrlRule:
    """Verdict on a host with its subdomains, for paths that start with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)

# Shares of the labelled addresses that have a combination, and of those that have its label.
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.7

LABEL = "label="


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a missing address or one without `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """`name, verdict` of the longest stated rule that fits, or null."""
    fits = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: len(rule.name), reverse=True)
    ]
    return F.coalesce(*fits)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of an address: of its host, every part of its path and every parameter's name."""
    labels = F.split(host, r"\.")
    tokens = F.array(
        F.concat(F.lit("top="), F.element_at(labels, -1)),
        F.concat(F.lit("domain="), F.substring_index(host, ".", -2)),
        F.concat(F.lit("host="), host),
        F.concat(F.lit("first="), F.get(labels, F.lit(0))),
        F.concat(F.lit("type="), F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)),
        F.concat(F.lit("scheme="), F.substring_index(url, "://", 1)),
    )
    folders = F.transform(F.split(path, "/"), lambda part: F.concat(F.lit("part="), part))
    settings = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    names = F.transform(settings, lambda setting: F.concat(F.lit("parameter="), F.substring_index(setting, "=", 1)))
    return F.array_distinct(F.filter(F.concat(tokens, folders, names), lambda t: t.isNotNull() & ~t.endswith("=")))


class RuleIndex:
    """Association rules by each of their tokens.

    A rule fits an address that has all its tokens. Of those that fit, the most confident
    decides, then the one with most support.
    """

    def __init__(self, rules: Sequence[tuple[Sequence[str], str, float, float]]):
        self._rules: list[tuple[int, str]] = []
        self._by_token: dict[str, list[int]] = defaultdict(list)
        for tokens, label, *_ in sorted(rules, key=lambda rule: (-rule[2], -rule[3], len(rule[0]), sorted(rule[0]))):
            # A rule never decides if a better one fits wherever it does.
            if self.verdict(tokens) is None:
                for token in tokens:
                    self._by_token[token].append(len(self._rules))
                self._rules.append((len(tokens), label))

    def verdict(self, tokens: Sequence[str]) -> str | None:
        found = Counter(number for token in tokens for number in self._by_token.get(token, ()))
        fitting = (number for number, n in found.items() if n == self._rules[number][0])
        best = min(fitting, default=None)
        return None if best is None else self._rules[best][1]


def mine_rules(labelled: DataFrame) -> RuleIndex:
    """Association rules from `tokens, verdict`.

    A token that always comes with one label is a rule that no combination with it can better, and one
    that all addresses have adds nothing to a combination. So combinations are looked for in all other
    tokens that are frequent enough, however many an address has. There are no more frequent tokens
    than the mean number of an address / LEAST_SUPPORT.
    """
    n, n_labels = labelled.agg(F.count(F.lit(1)), F.count_distinct("verdict")).first()
    if n_labels < 2:
        return RuleIndex([])
    label = F.when(F.min("verdict") == F.max("verdict"), F.min("verdict")).alias("label")
    counts = labelled.select(F.explode("tokens").alias("token"), "verdict").groupBy("token").agg(F.count(F.lit(1)).alias("n"), label)
    frequent = counts.where(F.col("n") >= LEAST_SUPPORT * n).collect()
    rules = [([row.token], row.label, 1.0, row.n / n) for row in frequent if row.label is not None]
    unclear = F.lit([row.token for row in frequent if row.label is None and row.n < n]).cast("array<string>")
    items = F.concat(F.array_intersect("tokens", unclear), F.array(F.concat(F.lit(LABEL), "verdict")))
    model = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(labelled.select(items.alias("items")))
    to_label = F.get("consequent", F.lit(0)).startswith(LABEL) & (F.col("lift") > 1)
    mined = model.associationRules.where(to_label).collect()
    return RuleIndex(rules + [(r.antecedent, r.consequent[0].removeprefix(LABEL), r.confidence, r.support) for r in mined])


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, otherwise: str = "allow") -> DataFrame:
    """`page_id, host, path, rule, verdict`; `rule` is null where no stated rule fits.

    There the association rules decide, and `otherwise` holds where none of them fits either.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("stated", longest_rule(F.col("host"), F.col("path"), rules))
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path"))
    rows = write_and_read(parts.withColumn("tokens", F.coalesce(tokens, F.array().cast("array<string>"))), "urls")
    labelled = rows.where("stated is not null").select("tokens", F.col("stated.verdict").alias("verdict"))
    index = rows.sparkSession.sparkContext.broadcast(mine_rules(labelled))

    @F.pandas_udf("string")
    def mined_verdict(tokens: pd.Series) -> pd.Series:
        return tokens.map(index.value.verdict)

    mined = F.coalesce(mined_verdict("tokens"), F.lit(otherwise))
    verdict = F.coalesce(F.col("stated.verdict"), mined)
    return rows.select("page_id", "host", "path", F.col("stated.name").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(read_table(spark, data_dir, "pages"))
