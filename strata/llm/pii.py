"""Personal data in texts: email addresses, IP addresses, card and phone numbers.

Strict patterns find what is personal data by its format alone. Loose patterns
then propose spans that may be personal data (numbers without a country code,
spelled-out addresses, long addresses); boosted trees judge these by their
format and by the words before them, and calibrated bounds select the ones to
redact. Matching, features and trees are all built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import let, running_total

KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


#: Per kind the pattern, and what a match must also fulfil. A match starts where no part of the same run lies
#: before it, or right after the last match, which keeps long runs linear without changing what is found.
STRICT: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              lambda v: F.lit(True)),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", _is_address),
    "card": (r"[0-9](?=[ -]?[0-9])[0-9]*+(?:[ -][0-9]++)*+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
}
#: One pattern with a branch per kind, so loose spans never overlap each other.
LOOSE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)+"
    r"|(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])"
    r"|(?<![0-9.+(-])(?<![0-9] )\(?[0-9]{2,5}\)?[ .-][0-9]{2,5}(?:[ .-][0-9]{2,5}){1,4}(?![0-9])"
)


#: Words before a number that make it a contact, or some other number.
CONTACT = r"\b(?:tel|phone|telephone|call|fax|mobile|cell|contact|text|whatsapp|telefon|handy|portable|móvil|llame)\b"
OTHER = r"\b(?:isbn|order|invoice|version|page|pages|price|section|serial|part|model|item|figure|date|since|between)\b"
#: What the trees see of a loose span and of the text before it.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "digits": lambda s: F.length(_digits(s["value"])),
    "groups": lambda s: F.regexp_count(s["value"], F.lit("[0-9]+")),
    "first_group": lambda s: F.length(F.regexp_extract(s["value"], "[0-9]+", 0)),
    "last_group": lambda s: F.length(F.regexp_extract(s["value"], "([0-9]+)[^0-9]*$", 1)),
    "bracket": lambda s: s["value"].startswith("(").cast("int"),
    "letters": lambda s: F.length(F.regexp_replace(s["value"], "[^A-Za-z]", "")),
    "colons": lambda s: F.regexp_count(s["value"], F.lit(":")),
    "contact": lambda s: s["before"].rlike(CONTACT).cast("int"),
    "other": lambda s: s["before"].rlike(OTHER).cast("int"),
}
BEFORE = 24


def loose_kind(value: Column) -> Column:
    return F.when(value.contains(":"), "ip").when(value.rlike(r"[\[(]at"), "email").otherwise("phone")


def spans(text: Column, pattern: str, kind: Column | Callable[[Column], Column], valid: Callable[[Column], Column],
          before: int = 0) -> Column:
    """Matches of a pattern as (start, kind, end, value, before), in code points; `before` is the text in front."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        sizes = let(F.split(text, pattern, -1), lambda gaps: F.transform(
            matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)))
        spots = let(running_total(sizes), lambda ends: F.transform(matches, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value"))))
        front = lambda s: F.substring(text, F.greatest(s["start"] - before, F.lit(0)) + 1,
                                      F.least(F.lit(before), s["start"]))
        return F.transform(F.filter(spots, lambda s: valid(s["value"])), lambda s: F.struct(
            s["start"].alias("start"), (kind(s["value"]) if callable(kind) else kind).alias("kind"),
            s["end"].alias("end"), s["value"].alias("value"),
            (F.lower(front(s)) if before else F.lit("")).alias("before")))

    return let(found, lambda m: F.when(F.size(m) > 0, placed(m)))


@dataclass(frozen=True)
class Leaf:
    value: float

    def over(self, row: Column) -> Column:
        return F.lit(self.value)


@dataclass(frozen=True)
class Split:
    """Left where the feature is at most the bound."""

    feature: str
    bound: float
    left: Split | Leaf
    right: Split | Leaf

    def over(self, row: Column) -> Column:
        return F.when(row[self.feature] <= self.bound, self.left.over(row)).otherwise(self.right.over(row))


def training_texts() -> list[tuple[str, int]]:
    """Sentences with one loose span each, and whether it is personal data. All of them are made up."""
    personal = ["(415) 555-0134", "415-555-0178", "020 7946 0958", "415.555.0199", "030 555 01 22", "01 55 50 12 34",
                "jo.doe (at) mail (dot) example (dot) org", "info[at]example.com", "a.b [at] example [dot] net",
                "2001:0db8:0000:0000:0000:ff00:0042:8329"]
    plain = ["2024-01-15", "12 34 56", "10-20-30", "1999-2004-2010", "15.01.2024", "100 200 300", "978-3-16-14841",
             "31 12 1999"]
    contacts = ["call me at", "phone", "tel", "contact", "fax", "mobile", "reach us under", "my number is", "and the", ""]
    others = ["order", "invoice", "version", "isbn", "pages", "between", "serial", "item", "in the", ""]
    rows = [(f"We wrote {c} {v} yesterday", 1) for v in personal for c in contacts]
    rows += [(f"We wrote {c} {v} yesterday", 0) for v in plain for c in others + contacts[:4]]
    return rows + [(f"See {c} {v} again", 0) for v in personal[1:4] for c in others[:8]]


def _grow(rows: list[dict], slope: list[float], curve: list[float], depth: int, rate: float) -> Split | Leaf:
    """The tree that best follows the gradients, by second-order gain."""
    gain = lambda part: sum(slope[i] for i in part) ** 2 / (sum(curve[i] for i in part) + 1)
    every, best = range(len(rows)), (1e-6, None)
    for name in FEATURES if depth else ():
        for bound in sorted({r[name] for r in rows})[:-1]:
            left = [i for i in every if rows[i][name] <= bound]
            right = [i for i in every if rows[i][name] > bound]
            if (won := gain(left) + gain(right) - gain(every)) > best[0]:
                best = (won, (name, bound, left, right))
    if not best[1]:
        return Leaf(-rate * sum(slope) / (sum(curve) + 1))
    name, bound, *sides = best[1]
    below = [_grow([rows[i] for i in x], [slope[i] for i in x], [curve[i] for i in x], depth - 1, rate) for x in sides]
    return Split(name, bound + 0.5, *below)


def _score(tree: Split | Leaf, row: dict) -> float:
    while isinstance(tree, Split):
        tree = tree.left if row[tree.feature] <= tree.bound else tree.right
    return tree.value


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees whose values add up to a score, and the least score of a redacted span per kind."""

    trees: list[Split | Leaf]
    least: dict[str, float]

    def accepts(self, span: Column) -> Column:
        row = F.struct(*[of(span).alias(name) for name, of in FEATURES.items()])
        score = let(row, lambda f: reduce(Column.__add__, [t.over(f) for t in self.trees], F.lit(0.0)))
        least = F.coalesce(*[F.when(span["kind"] == k, F.lit(v)) for k, v in self.least.items()], F.lit(math.inf))
        return score >= least


def loose_spans(text: Column) -> Column:
    return spans(text, LOOSE, loose_kind, lambda v: F.lit(True), BEFORE)


def train_spans(spark: SparkSession, texts: list[tuple[str, int]] | None = None, trees: int = 12, depth: int = 3,
                rate: float = 0.5, precision: float = 0.98) -> SpanModel:
    """Boost trees on labelled sentences, and set each kind's bound where accepted spans reach the precision.

    The sentences, a few hundred, hold one loose span each; one in four only sets the bounds.
    """
    found = spark.createDataFrame(texts or training_texts(), "text string, label int").select(
        "label", F.explode(loose_spans(F.col("text"))).alias("s"))
    rows = [r.asDict() for r in found.select("label", F.col("s.kind").alias("kind"), *[
        of(F.col("s")).alias(name) for name, of in FEATURES.items()]).collect()]
    rows.sort(key=lambda r: sorted((k, str(v)) for k, v in r.items()))
    used, back = [r for i, r in enumerate(rows) if i % 4], rows[::4]
    grown, scores = [], [0.0] * len(used)
    for _ in range(trees):
        p = [1 / (1 + math.exp(-s)) for s in scores]
        grown.append(_grow(used, [q - r["label"] for q, r in zip(p, used, strict=True)], [q * (1 - q) for q in p],
                           depth, rate))
        scores = [s + _score(grown[-1], r) for s, r in zip(scores, used, strict=True)]

    least = {}
    for kind in sorted({r["kind"] for r in rows}):
        ranked = sorted(((sum(_score(t, r) for t in grown), r["label"]) for r in back if r["kind"] == kind), reverse=True)
        for i, (score, _) in enumerate(ranked, 1):
            if i == len(ranked) or ranked[i][0] < score:
                if sum(label for _, label in ranked[:i]) >= precision * i:
                    least[kind] = max(score, 0.0)
    return SpanModel(grown, least)


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """docs with an array column `personal_data` of (start, kind, end, strict), ordered by start and then kind.

    Positions count code points and `end` is exclusive. Spans of different kinds
    may overlap, but a loose span never overlaps a strict one. Every row comes
    back once; null and empty texts have no spans. A column called
    `personal_data` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    short = lambda s, strict: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"),
                                       s["kind"].alias("kind"), F.lit(strict).alias("strict"))
    each = lambda found, strict: F.coalesce(F.transform(found, lambda s: short(s, strict)), F.array())
    strict = F.concat(*[each(spans(whole, p, F.lit(k), valid), True) for k, (p, valid) in STRICT.items()])
    loose = each(F.filter(loose_spans(whole), model.accepts), False)
    near = len(KINDS)  # at most one strict span per kind covers a place, so overlaps lie this close in order
    apart = lambda all_: F.filter(all_, lambda s, i: s["strict"] | ~F.exists(
        F.slice(all_, F.greatest(i - near, F.lit(0)) + 1, 2 * near + 1),
        lambda o: o["strict"] & (o["start"] < s["end"]) & (o["end"] > s["start"])))
    found = let(F.sort_array(F.concat(strict, loose)), apart)
    return docs.withColumn("personal_data", F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["strict"].alias("strict"))))


def redact(text: Column, found: Column) -> Column:
    """The text with every span of `personal_data` replaced by its kind in angle brackets; overlaps are merged."""
    start = lambda r: r["text_end"]
    step = lambda r, s: F.struct(
        F.when(s["start"] < start(r), r["out"]).otherwise(F.concat(
            r["out"], F.substring(text, start(r) + 1, s["start"] - start(r)), F.lit("<"), s["kind"], F.lit(">"))
        ).alias("out"), F.greatest(start(r), s["end"]).alias("text_end"))
    first = F.struct(F.lit("").alias("out"), F.lit(0).alias("text_end"))
    return F.aggregate(found, first, step, lambda r: F.concat(r["out"], F.substring(
        text, start(r) + 1, F.length(text) - start(r))))
