"""Find and mask personal data with weak supervision, using DataFrame functions only.

Patterns propose candidate spans. Addresses, card and phone numbers that also pass their checks (number
ranges, digit counts, the Luhn checksum) are base spans and always count. Every candidate is also judged
by three labelers, each of which votes for, against or not at all:

* format: does the text pass the strict checks of its kind?
* gazetteer: does it hold a listed part, such as a known domain ending or key prefix?
* context: do the words before it speak of such data, or of something else?

Expectation-maximisation estimates from all votes, without labels, how reliable each labeler is. The
estimated labels then train a logistic span classifier, which becomes one SQL expression and adds the
candidates that it accepts. Both steps read only a table of vote patterns, which has a few hundred rows
whatever the corpus holds.

Defined results: a NULL text has no spans and stays NULL when masked; repeated rows and rows without id
are handled like all others; all columns but the text are kept as they are. Positions count characters
(code points), ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.session import materialize

KINDS = ["email", "ip", "card", "phone", "secret"]

LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


@dataclass(frozen=True)
class Pattern:
    """How candidates of a kind look. Texts that lack ``needs`` are not searched.

    ``check`` is the strict test, given a candidate and its digits.

    Repeats are possessive and runs are entered only at their start or after the last match. That changes
    no match, but keeps the time linear and the stack flat on long runs.
    """

    kind: str
    needs: str
    regex: str
    check: Callable[[Column, Column], Column]
    base: bool = True


PATTERNS = [
    Pattern("email", "@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda value, digits: F.lit(True)),
    Pattern("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda value, digits: F.rlike(value, F.lit(rf"^{BYTE}([.]{BYTE}){{3}}$"))),
    Pattern("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", lambda value, digits: F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)),
    Pattern("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: F.length(digits).between(9, 15)),
    Pattern("email", r"[(\[]at[)\]]", rf"(?:\G|(?<!{LOCAL})){LOCAL}++ ?[(\[]at[)\]] ?[A-Za-z0-9.-]++", lambda value, digits: F.rlike(value, F.lit("[.][A-Za-z]{2,}$")), base=False),
    Pattern("phone", "[0-9]{4}", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])", lambda value, digits: F.length(digits) == 10, base=False),
    Pattern("secret", "[0-9]", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+", lambda value, digits: F.length(digits) >= 4, base=False),
]

#: Listed parts of personal data, by kind.
GAZETTEER = {
    "email": "[.](com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "ip": "^(?!0[.]|255[.])",
    "card": "^(4|5[1-5]|2[2-7]|3[47]|6011)",
    "phone": "^([+]|[(])",
    "secret": "^(sk|pk|ghp|gho|xox[bp]|AKIA|AIza|eyJ)|^[0-9a-f]+$",
}

#: Words before a span that speak of such data, by kind, and words that speak of something else.
CONTEXT = {
    "email": "e-?mail|contact|write|reach",
    "ip": "[^a-z]ip[^a-z]|address|server|host|login|from",
    "card": "card|visa|master|amex|credit|payment",
    "phone": "phone|call|tel|mobile|fax|contact",
    "secret": "token|secret|key|password|passwd|auth|bearer",
}
OTHER_CONTEXT = "version|order|invoice|isbn|page|article|total|number|commit|checksum|release"

OPEN, CLOSE, NEITHER = "\x01", "\x02", "\x03"
CANDIDATE = "struct<kind:int,base:boolean,start:int,end:int,format:int,gazetteer:int,context:int>"


def _matches(text: Column, pattern: Pattern) -> Column:
    """All matches with their positions: marked in the text, cut at the marks, lengths summed up."""
    marked = F.regexp_replace(F.translate(text, OPEN + CLOSE, NEITHER * 2), pattern.regex, f"{OPEN}$0{CLOSE}")
    none = "array<struct<start:int,end:int,value:string,before:string>>"
    first = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), F.array().cast(none).alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        match = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), state["before"].alias("before"))
        found = F.when(state["inside"], F.array_append(state["found"], match)).otherwise(state["found"]).cast(none)
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), F.right(part, F.lit(32)).alias("before"), found.alias("found"))

    found = F.aggregate(F.split(marked, f"[{OPEN}{CLOSE}]", -1), first, step, lambda state: state["found"])
    return F.when(F.rlike(text, F.lit(pattern.needs)), found).otherwise(F.array().cast(none))


def _judged(pattern: Pattern, match: Column) -> Column:
    """A match as a candidate span with the labelers' votes."""
    value, before = match["value"], F.lower(match["before"])
    passes = pattern.check(value, F.regexp_replace(value, "[^0-9]", ""))
    context = F.when(F.rlike(before, F.lit(CONTEXT[pattern.kind])), 1).when(F.rlike(before, F.lit(OTHER_CONTEXT)), -1)
    return F.struct(
        F.lit(KINDS.index(pattern.kind)).alias("kind"),
        (passes & F.lit(pattern.base)).alias("base"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.when(passes, 1).otherwise(-1).alias("format"),
        F.when(F.rlike(value, F.lit(GAZETTEER[pattern.kind])), 1).otherwise(0).alias("gazetteer"),
        context.otherwise(0).alias("context"),
    )


def candidates(text: Column) -> Column:
    """All candidate spans of a text with the labelers' votes (1, 0 or -1)."""
    found = []
    for pattern in PATTERNS:
        judge = partial(_judged, pattern)
        found.append(F.transform(_matches(text, pattern), judge))
    return F.concat(*found).cast(f"array<{CANDIDATE}>")


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of the votes, by labeler, and how reliable each labeler was found to be."""

    bias: float
    weights: dict[str, float]
    reliability: dict[str, float]

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.bias)
        for labeler, weight in self.weights.items():
            total = total + span[labeler] * F.lit(weight)
        return total > 0


LABELERS = ["format", "gazetteer", "context"]


def fit(votes: list[tuple[int, ...]], counts: list[int], rounds: int = 50) -> SpanClassifier:
    """Estimate labels and labeler reliability from vote patterns, then train the classifier on them.

    Each labeler's votes are taken as independent given the true label. The first guess is the
    majority. Without votes nothing is accepted.
    """
    if not votes:
        return SpanClassifier(-1.0, dict.fromkeys(LABELERS, 0.0), dict.fromkeys(LABELERS, 0.0))
    table, weight = np.array(votes), np.array(counts, float)
    onehot = (table[:, :, None] == np.array([-1, 0, 1])).astype(float)
    true = 1 / (1 + np.exp(-2.0 * table.sum(axis=1)))
    for _ in range(rounds):
        share = (weight * true).sum() / weight.sum()
        given = [np.einsum("i,ijk->jk", weight * part, onehot) + 0.5 for part in (1 - true, true)]
        given = [x / x.sum(axis=1, keepdims=True) for x in given]
        odds = np.log((share + 1e-6) / (1 - share + 1e-6)) + np.einsum("ijk,jk->i", onehot, np.log(given[1] / given[0]))
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    reliability = {
        name: float((weight * (true * (table[:, i] == 1) + (1 - true) * (table[:, i] == -1))).sum() / max(1.0, weight[table[:, i] != 0].sum()))
        for i, name in enumerate(LABELERS)
    }
    features = np.column_stack([np.ones(len(table)), table])
    weights, balance = np.zeros(features.shape[1]), weight / weight.sum()
    for _ in range(100):  # Newton steps with a small ridge
        guess = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (balance * (true - guess)) - 1e-3 * weights
        curve = (features.T * (balance * guess * (1 - guess))) @ features + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return SpanClassifier(float(weights[0]), dict(zip(LABELERS, map(float, weights[1:]), strict=True)), reliability)


def find(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Find personal data in every document.

    Returns the document as struct ``row`` and its ``spans``, sorted by kind and start: ``kind`` (a place
    in ``KINDS``), ``base``, ``start`` and ``end``. Added spans never overlap base spans.
    """
    row = F.struct(*(docs[name] for name in docs.columns)).alias("row")
    found = materialize(docs.select(row, candidates(F.coalesce(docs[text_column], F.lit(""))).alias("found")), "candidates")
    return accept(found)


def accept(found: DataFrame) -> DataFrame:
    """Train the classifier on stored candidates (column ``found``) and replace them by ``spans``."""
    votes = found.select(F.explode("found").alias("span")).groupBy(*(F.col("span")[name].alias(name) for name in LABELERS)).count().collect()
    model = fit([tuple(vote)[:-1] for vote in votes], [vote["count"] for vote in votes])
    base = F.filter("found", lambda span: span["base"])

    def added(span: Column) -> Column:
        apart = F.forall("base", lambda other: (other["end"] <= span["start"]) | (other["start"] >= span["end"]))
        return ~span["base"] & model.accepts(span) & apart

    spans = F.concat("base", F.filter("found", added))
    short = F.transform(spans, lambda span: F.struct(*(span[name].alias(name) for name in ("kind", "start", "end", "base"))))
    kept = [name for name in found.columns if name != "found"]
    return found.withColumn("base", base).select(*kept, F.array_sort(short).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", names[span["kind"]], span["start"], span["end"])), ",")


def mask(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets, such as ``[email]``; overlapping spans become one."""
    found = find(docs, text_column)
    names, text = F.array(*map(F.lit, KINDS)), F.col("row")[text_column]
    ordered = F.array_sort(F.transform("spans", lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))
    state = "struct<at:int,parts:array<string>>"

    def step(state_: Column, span: Column) -> Column:
        between = F.substr(text, state_["at"] + 1, span["start"] - state_["at"])
        parts = F.when(span["start"] >= state_["at"], F.concat(state_["parts"], F.array(between, F.concat(F.lit("["), names[span["kind"]], F.lit("]")))))
        return F.struct(F.greatest(state_["at"], span["end"]).alias("at"), parts.otherwise(state_["parts"]).alias("parts")).cast(state)

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")).cast(state)
    masked = F.aggregate(ordered, first, step, lambda end: F.concat(F.array_join(end["parts"], ""), F.substr(text, end["at"] + 1)))
    masked = F.when(F.size("spans") > 0, masked).otherwise(text)
    return found.select(*(masked.alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns))
