"""Personal data and credentials in texts, as spans.

Addresses and numbers with a fixed form are found by rules. Credentials have none, so
several weak labelers vote on each candidate: the form of the value, a list of words
that announce one, and the characters around it. Expectation maximisation over the
votes of the whole corpus estimates how far each labeler can be trusted, and so how
likely each candidate is a credential. These likelihoods train the classifier that
decides on every span from its own features.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstat.llm.text import last_where, let, sums_before

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

#: A match of each kind; the loops give nothing back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+",
}

#: A character that every match of the kind has, to pass over texts without one.
NEEDS = {"email": "@", "ip": "[0-9][.]", "card": "[0-9][ -]?[0-9]", "phone": "[+]", "secret": "[0-9]"}

ANNOUNCES_SECRET = ("api_key", "apikey", "auth", "bearer", "credential", "key", "passwd", "password", "pwd", "secret", "token")
CONTEXT = 24
ROUNDS = 50

Span = Column
ARRAY = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind as (start, kind, end, value, before), in code points, the end exclusive."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.filter(F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("value")), lambda x: x["value"].isNotNull())

    def placed(pieces: Column) -> Column:
        before = sums_before(F.transform(pieces, lambda x: F.length(x["gap"]) + F.length(x["value"])))
        return F.transform(F.arrays_zip(pieces.alias("piece"), before.alias("at")), lambda x: span(x["piece"], x["at"]))

    def span(piece: Column, at: Column) -> Column:
        begin = at + F.length(piece["gap"])
        return F.struct(
            begin.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (begin + F.length(piece["value"])).alias("end"),
            piece["value"].alias("value"),
            F.right(piece["gap"], F.lit(CONTEXT)).alias("before"),
        )

    return F.when(text.rlike(NEEDS[kind]), let(pieces, placed)).otherwise(F.array().cast(ARRAY))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _small(part: Column) -> Column:
    """A part of an address is at most 255."""
    return part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, "[.]"), _small),
    "card": lambda value: F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def rule_spans(text: Column) -> Column:
    """The spans of the kinds with a fixed form."""
    def valid(kind: str) -> Column:
        return F.filter(matches(text, kind), lambda s: VALID[kind](s["value"]))

    return F.concat(*map(valid, VALID))


def candidates(text: Column, known: Column) -> Column:
    """Long runs of letters and digits that overlap no known span."""
    def apart(found: Column, kind: int) -> Column:
        """The runs that no span of a kind overlaps. These lie in order and apart, so the last to start before a run's end decides."""
        own = F.filter(known, lambda s: s["kind"] == kind)
        last = lambda x, c: last_where(x["own"], lambda s: s["start"] < c["end"])
        free = lambda x, c: F.coalesce(last(x, c)["end"] <= c["start"], F.lit(True))
        return let(F.struct(found.alias("runs"), own.alias("own")), lambda x: F.filter(x["runs"], lambda c: free(x, c)))

    return reduce(apart, range(len(VALID)), matches(text, "secret"))


def votes(span: Span) -> list[Column]:
    """Whether each labeler takes the span for a credential."""
    value, before = span["value"], F.lower(span["before"])
    return [
        value.rlike(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36})$"),
        before.rlike(rf"(?:{'|'.join(ANNOUNCES_SECRET)})[^a-z0-9]{{0,5}}$"),
        before.rlike(r"[=:]\s*[\"']?$"),
        F.length(_digits(value)).between(F.length(value) / 5, 4 * F.length(value) / 5),
    ]


def features(span: Span) -> list[Column]:
    """Small whole numbers, each below FEATURE_VALUES, that describe a span."""
    value, size = span["value"], F.length(span["value"])
    return [
        F.least(size / 8, F.lit(7)).cast("int"),
        (8 * F.length(_digits(value)) / (size + 1)).cast("int"),
        value.rlike("[a-z]").cast("int") + 2 * value.rlike("[A-Z]").cast("int") + 4 * value.rlike("[_+/-]").cast("int"),
        span["before"].rlike(r"[\"'=:]\s*$").cast("int") + 2 * span["before"].rlike(r"[A-Za-z]\s*[=:]?\s*[\"']?$").cast("int"),
    ]


FEATURE_VALUES = 8


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds that a span is a credential: `base` plus a weight for each value of each feature."""

    base: float
    weights: tuple[tuple[float, ...], ...]

    def accepts(self, span: Span) -> Column:
        table = lambda row: F.split(F.lit(",".join(map(str, row))), ",").cast("array<double>")
        total = reduce(lambda a, b: a + b, (F.get(table(w), f) for w, f in zip(self.weights, features(span), strict=True)))
        return total + self.base > 0


def fit(counts: list[tuple[tuple[bool, ...], tuple[int, ...], int]]) -> SpanClassifier:
    """Learns from how often each combination of votes and features occurs in the corpus."""
    by_votes: dict[tuple[bool, ...], int] = {}
    for v, _, n in counts:
        by_votes[v] = by_votes.get(v, 0) + n
    likely = reliabilities(by_votes)
    total = [1.0, 1.0]
    seen = [[[1.0, 1.0] for _ in range(FEATURE_VALUES)] for _ in (counts[0][1] if counts else ())]
    for v, f, n in counts:
        for secret, share in ((1, likely[v]), (0, 1 - likely[v])):
            total[secret] += n * share
            for k, value in enumerate(f):
                seen[k][value][secret] += n * share
    log_odds = lambda pair: round(math.log(pair[1] / (total[1] + FEATURE_VALUES)) - math.log(pair[0] / (total[0] + FEATURE_VALUES)), 4)
    return SpanClassifier(math.log(total[1] / total[0]), tuple(tuple(log_odds(pair) for pair in values) for values in seen))


def reliabilities(by_votes: dict[tuple[bool, ...], int]) -> dict[tuple[bool, ...], float]:
    """How likely each combination of votes means a credential, by expectation maximisation.

    Each labeler says yes with one chance for credentials and another for the rest.
    Counts of one for and against each start value keep both from reaching 0 or 1.
    """
    likely = {v: sum(v) / len(v) for v in by_votes}
    for _ in range(ROUNDS):
        parts = [{v: n * (likely[v] if k else 1 - likely[v]) for v, n in by_votes.items()} for k in (0, 1)]
        sums = [sum(part.values()) for part in parts]
        yes = [
            [(sum(n for v, n in part.items() if v[i]) + start) / (s + 1) for i in range(len(next(iter(by_votes), ())))]
            for part, s, start in zip(parts, sums, (0.2, 0.8), strict=True)
        ]
        chance = lambda v, k: (sums[k] + 1) * math.prod(p if said else 1 - p for said, p in zip(v, yes[k], strict=True))
        likely = {v: chance(v, 1) / (chance(v, 0) + chance(v, 1)) for v in by_votes}
    return likely


def train(spans: DataFrame) -> SpanClassifier | None:
    """The classifier for the candidates in (text, known) of all rows; None if there are none."""
    found = spans.select(F.explode(candidates(F.col("text"), F.col("known"))).alias("span"))
    told = found.select(F.array(*votes(F.col("span"))).alias("votes"), F.array(*features(F.col("span"))).alias("features"))
    counts = [(tuple(r["votes"]), tuple(r["features"]), r["count"]) for r in told.groupBy("votes", "features").count().collect()]
    return fit(counts) if counts else None


def private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spans): for each row all spans by start and kind, with `kind` as an index of KINDS.

    A span is (start, kind, end, value, before): code points, the end exclusive, and the
    text just before it. Spans of different kinds may overlap. NULL and empty texts have
    none. Each row stands for itself, so repeated rows and NULL ids stay as they are.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = texts.withColumn("known", rule_spans(F.col("text")))
    classifier = train(spans)
    more = F.array().cast(ARRAY)
    if classifier:
        more = F.filter(candidates(F.col("text"), F.col("known")), classifier.accepts)
    return spans.select("doc_id", "text", F.sort_array(F.concat("known", more)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
