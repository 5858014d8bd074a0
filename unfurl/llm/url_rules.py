"""Judge web addresses by fixed rules and by rules mined from labelled addresses.

A fixed rule names a host suffix and a path prefix; the longest one that fits decides. For all other
addresses, FP-growth finds combinations of address tokens that often come with one label. Combinations
with enough support and confidence become rules; one that says no more than a shorter one is dropped.
Rules are matched by an inverted index: each address looks up its tokens among the rules' rarest ones
and then checks the candidates' other tokens. The most confident rule decides.

Defined results: a NULL address, or one without ``://``, has an empty host and path and is judged by no
fixed rule; an address that no rule fits gets the default verdict. Repeated rows are judged as often as
they occur. Only the id and the address are read.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.session import materialize

ALLOW, BLOCK = "allow", "block"

#: Least share of the labelled addresses that a mined rule fits, and least share with its label.
SUPPORT = 0.002
CONFIDENCE = 0.8


@dataclass(frozen=True)
class FixedRule:
    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of an address; empty if it has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fixed_rule(host: Column, path: Column, rules: list[FixedRule]) -> tuple[Column, Column]:
    """The longest fixed rule that fits, as text, and its verdict; NULL if none does."""
    none, names, verdicts = F.lit(None).cast("string"), [], []
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        names.append(F.when(fits, F.lit(str(rule))))
        verdicts.append(F.when(fits, F.lit(rule.verdict)))
    return F.coalesce(*names, none), F.coalesce(*verdicts, none)


def address_tokens(host: Column, path: Column) -> Column:
    """The distinct words of an address: parts of the host name and of the path, numbers as ``#``."""
    parts = F.transform(F.split(host, "[.-]"), lambda part: F.concat(F.lit("host:"), part))
    folders = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "#"), "[/._-]"), lambda part: F.concat(F.lit("path:"), part))
    return F.array_sort(F.array_distinct(F.filter(F.concat(parts, folders), lambda token: ~F.endswith(token, F.lit(":")))))


def _fitting(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of a token set and a rule whose tokens are all in the set, by an inverted index.

    Rules are indexed under their rarest token only, so common tokens lead to few candidates.
    """
    found = sets.select("tokens", F.explode("tokens").alias("rarest")).join(rules, "rarest")
    return found.where(F.size(F.array_except("rule_tokens", "tokens")) == 0)


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Mine rules from ``tokens`` and ``label``: ``rule_tokens``, ``rarest``, ``mined``, ``confidence``, ``support``.

    A rule is dropped if some of its tokens alone point to the same label with as much confidence.
    """
    items = materialize(labelled.select(F.array_append("tokens", F.concat(F.lit("label:"), "label")).alias("items"), "tokens"), "labelled")
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(items)
    found = model.associationRules.where("consequent[0] LIKE 'label:%' AND size(filter(antecedent, t -> t LIKE 'label:%')) = 0")
    frequency = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    rules = found.select(F.array_sort("antecedent").alias("rule_tokens"), F.substr(F.col("consequent")[0], F.lit(7)).alias("mined"), "confidence", "support")
    rarest = rules.select("rule_tokens", F.explode("rule_tokens").alias("token")).distinct().join(frequency, "token")
    rarest = rarest.groupBy("rule_tokens").agg(F.min(F.struct("freq", "token"))["token"].alias("rarest"))
    rules = materialize(rules.join(rarest, "rule_tokens"), "mined-rules")
    longer = rules.select(F.col("rule_tokens").alias("tokens"), F.col("mined").alias("label"), F.col("confidence").alias("reached"))
    shorter = _fitting(longer.select("tokens").distinct(), rules.select("rule_tokens", "rarest", "mined", "confidence"))
    needless = (
        shorter.where("size(rule_tokens) < size(tokens)")
        .join(longer, "tokens")
        .where("mined = label AND confidence >= reached")
        .select(F.col("tokens").alias("rule_tokens"), "mined")
    )
    return rules.join(needless.distinct(), ["rule_tokens", "mined"], "left_anti")


def judge(pages: DataFrame, fixed: list[FixedRule], default: str = ALLOW, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Judge every address: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    The addresses that fixed rules decide are the labelled examples for the others.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = fixed_rule(F.col("host"), F.col("path"), fixed)
    parsed = materialize(parsed.select("*", rule.alias("rule"), verdict.alias("label"), address_tokens(F.col("host"), F.col("path")).alias("tokens")), "addresses")
    rules = mine_rules(parsed.where("label IS NOT NULL"), support, confidence)
    best = F.max(F.struct("confidence", "support", F.array_join("rule_tokens", " ").alias("text"), "mined"))
    decided = _fitting(parsed.where("label IS NULL").select("tokens").distinct(), rules).groupBy("tokens").agg(best.alias("best"))
    return parsed.join(decided, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("label", "best.mined", F.lit(default)).alias("verdict"),
        F.when(F.col("label").isNull(), F.col("best.text")).alias("mined_rule"),
    )
