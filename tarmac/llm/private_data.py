"""Personal data in texts, found by weakly supervised labelers.

Strict patterns find spans that always count.  Looser patterns propose more,
and three kinds of labelers vote on every candidate: its form, a gazetteer of
telling words, and the text before it.  Nobody labels anything by hand:
expectation-maximisation estimates how reliable each labeler is from how they
agree, and a naive Bayes classifier, trained on the resulting probabilities,
decides on the proposed spans from their features.

Everything over texts is SQL expressions.  The driver sees only counts by
vote and feature, whose number is bounded by their few values.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stored

# Java patterns.  Possessive quantifiers and the look-behinds change no match;
# they keep the search linear in texts that are one long run of characters.
LOCAL = "[A-Za-z0-9._%+-]"
BASE = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "masked_email": r"(?<![\w.-])[\w.-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,63}+){1,8}+",
    "local_phone": r"(?<![\w+.)-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    "secret": r"(?<!\w)(?i:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?[^\s,;]{6,}+",
}
KINDS = (*BASE, *PROPOSED)
CONTEXT = 24

PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CONTACT_WORDS = "mail|tel|phone|call|fax|contact|write|card|visa|login|user|host|server|address"
CODE_WORDS = "isbn|issn|doi|version|order|invoice|item|part|page|figure|table|example"
KNOWN_WORDS = "gmail|yahoo|outlook|hotmail|example|[.](?:com|org|net|edu|de|fr|es)$|password|passwd|secret|api"


class Reliability(NamedTuple):
    """Chance of each vote (-1, 0, 1) given that a span is private, or not."""

    private: dict[int, float]
    other: dict[int, float]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match of a strict pattern passes its kind's further rule."""
    digits = _digits(match)
    return (
        F.when(kind == "ip", match.rlike(rf"^{PART}(?:\.{PART}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits) <= 19, F.call_function("luhn_check", digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches(kind: str, pattern: str, text: Column) -> Column:
    """All matches of a pattern with their number, length, and the length and
    end of the text between the match before and this one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    # Arrays travel as one struct, so that each pattern runs twice, not per match.
    both = F.when(text.rlike(pattern), F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.size(found)).alias("gap")))
    both = both.cast("array<struct<match: string, gap: string>>")
    return F.transform(
        F.coalesce(both, F.array().cast("array<struct<match: string, gap: string>>")),
        lambda x, k: F.struct(
            F.lit(kind).alias("kind"),
            k.alias("number"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["match"]).alias("length"),
            x["match"].alias("match"),
            F.lower(F.right(x["gap"], F.lit(CONTEXT))).alias("before"),
        ),
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate span, and one with a null ``kind`` for each
    document without any: ``row``, ``doc_id``, ``kind``, ``start``, ``end``
    (code points, end exclusive), ``strict``, the votes and the features."""
    text = F.col("_text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("_text"))
    spans = F.concat(*(_matches(kind, pattern, text) for kind, pattern in {**BASE, **PROPOSED}.items()))
    found = rows.select("row", "doc_id", F.explode_outer(spans).alias("span")).select("row", "doc_id", "span.*")
    in_kind = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(in_kind).cast("int")
    kind, match, before = F.col("kind"), F.col("match"), F.col("before")
    digits, strict = _digits(match), kind.isin(*BASE)
    found = found.select(
        "row", "doc_id", "kind", (end - F.col("length")).alias("start"), end.alias("end"), strict.alias("strict"), _valid(kind, match).alias("valid"),
        # The labelers: form, gazetteer and context.
        F.when(F.length(F.regexp_replace(digits, "(.)\\1+", "$1")) * 2 < F.length(digits), -1).when(_valid(kind, match), 1).otherwise(-1).alias("form"),
        F.when(F.lower(match).rlike(KNOWN_WORDS), 1).otherwise(0).alias("known"),
        F.when(before.rlike(CODE_WORDS), -1).when(before.rlike(CONTACT_WORDS), 1).otherwise(0).alias("context"),
        # The features.
        F.least(F.col("length") / 8, F.lit(5)).cast("int").alias("size"),
        F.when(F.length("match") == 0, 0).otherwise(F.length(digits) * 3 / F.length("match")).cast("int").alias("digits"),
        F.when(before == "", "start").when(before.rlike("[a-z] $"), "word").when(before.rlike("[.!?:]\\s$"), "stop").otherwise("other").alias("after"),
        (end - F.length(F.regexp_replace(match, r"^[^=:]*[=:]\s?", ""))).alias("value"),
    )
    # A proposed span that touches a strict one says nothing new.  A secret may
    # hold a strict one by chance, and is only known if that is its whole value.
    by_start = Window.partitionBy("row").orderBy("start", "end")
    sure = F.col("strict") & F.col("valid")
    reached = F.max(F.when(sure, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    # The next strict start, and the furthest end from there.
    ahead = F.max(F.when(sure, F.struct((-F.col("start")).alias("back"), "end"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    touches = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(-ahead["back"] < F.col("end"), F.lit(False))
    known = F.coalesce(reached >= F.col("end"), F.lit(False)) | F.coalesce((-ahead["back"] <= F.col("value")) & (ahead["end"] >= F.col("end")), F.lit(False))
    return found.withColumn("touches", ~F.col("strict") & F.when(F.col("kind") == "secret", known).otherwise(touches)).drop("value")


def estimate_reliabilities(votes: dict[tuple[int, ...], float], rounds: int = 50) -> tuple[float, list[Reliability]]:
    """Expectation-maximisation over counts by votes: the share of private
    spans, and each labeler's reliability.  Starts from labelers that are
    right more often than not, which settles which side is which."""
    labelers = len(next(iter(votes), ()))
    share, found = 0.5, [Reliability({-1: 0.1, 0: 0.3, 1: 0.6}, {-1: 0.6, 0: 0.3, 1: 0.1})] * labelers
    for _ in range(rounds):
        weights = {v: n * private_chance(v, share, found) for v, n in votes.items()}
        total, private = sum(votes.values()), sum(weights.values())
        share = (private + 1) / (total + 2)

        def rates(k: int, counts: dict[tuple[int, ...], float]) -> dict[int, float]:
            whole = sum(counts.values())
            return {x: (sum(n for v, n in counts.items() if v[k] == x) + 1) / (whole + 3) for x in (-1, 0, 1)}

        others = {v: n - weights[v] for v, n in votes.items()}
        found = [Reliability(rates(k, weights), rates(k, others)) for k in range(labelers)]
    return share, found


def private_chance(votes: tuple[int, ...], share: float, reliabilities: list[Reliability]) -> float:
    """The probability that a span with these votes is private."""
    odds = log(share / (1 - share)) + sum(log(r.private[v] / r.other[v]) for v, r in zip(votes, reliabilities))
    return 1 / (1 + exp(-max(-30.0, min(30.0, odds))))


def train_classifier(counts: list[tuple[tuple[int, ...], tuple[str, ...], int]]) -> tuple[float, dict[str, float]]:
    """Naive Bayes on counts by votes and features, weighted by what the
    labelers' votes say: the log odds to start from, and of each feature."""
    by_votes: dict[tuple[int, ...], float] = defaultdict(float)
    for votes, _, n in counts:
        by_votes[votes] += n
    share, reliabilities = estimate_reliabilities(by_votes)
    private: dict[str, float] = defaultdict(float)
    total: dict[str, float] = defaultdict(float)
    for votes, features, n in counts:
        for name in ("", *features):
            private[name] += n * private_chance(votes, share, reliabilities)
            total[name] += n
    if not total[""]:
        return 0.0, {}
    other = {name: total[name] - private[name] for name in total}
    start = log((private[""] + 0.5) / (other[""] + 0.5))

    def share(name: str, among: dict[str, float]) -> float:
        """How much of a class has a feature.  One more span, as spans are on
        the whole, is added to the class: a rare feature alone says nothing."""
        return (among[name] + total[name] / total[""]) / (among[""] + 1)

    return start, {name: log(share(name, private) / share(name, other)) for name in total if name}


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and
    ``spans``, an array of (``place``, ``start``, ``end``, ``kind``,
    ``strict``) ordered by kind as in ``KINDS``, then by start.

    Strict spans of one kind never overlap, those of different kinds may.
    Null and empty texts have no spans."""
    found = stored(find_candidates(docs), "private-data")
    features = [F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in ("kind", "size", "digits", "after")]
    votes = [F.col(name) for name in ("form", "known", "context")]
    groups = found.where("kind IS NOT NULL").groupBy(F.array(*votes).alias("votes"), F.array(*features).alias("features")).count()
    start, odds = train_classifier([(tuple(r.votes), tuple(r.features), r["count"]) for r in groups.collect()])
    table = F.create_map(*(F.lit(x) for pair in odds.items() for x in pair)) if odds else F.create_map().cast("map<string,double>")
    score = F.lit(start) + sum(F.coalesce(table[name], F.lit(0.0)) for name in features)
    accepted = F.when(F.col("strict"), F.col("valid")).otherwise((score > 0) & ~F.col("touches"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.when(accepted, F.struct(place.alias("place"), "start", "end", "kind", "strict"))
    return found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).drop("row")
