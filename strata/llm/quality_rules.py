"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every statistic and every rule is a built-in expression, so a corpus is judged
in a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import covered, let, run_hashes

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on are this by be or from at "
    "der die das und ist von zu mit den ein eine nicht auf für im "
    "le la les de des et est un une en que qui dans pour au "
    "el los las y del se con por su para como no lo"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails when the count `part`, divided by the count `whole` if given, lies outside [low, high]."""

    name: str
    part: str
    whole: str | None = None
    low: float = 0.0
    high: float = float("inf")

    def broken_by(self, stats: Column) -> Column:
        value = stats[self.part].cast("double")
        if self.whole:
            value = F.try_divide(value, stats[self.whole])
        return (value < self.low) | (value > self.high)


#: The base rules decide alone; the others tell prose from tables, code and symbol noise.
BASE_RULES = (
    Rule("too_few_words", "n_words", low=20),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.3),
)
RATIO_RULES = (
    Rule("word_length", "word_chars", "n_words", low=2, high=25),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.01),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
)


def failed_rules(rules: tuple[Rule, ...], stats: Column) -> Column:
    """Names of the rules that a struct of statistics breaks; a ratio over nothing breaks none."""
    return F.array_compact(F.array(F.lit(None).cast("string"),
                                   *[F.when(r.broken_by(stats), F.lit(r.name)) for r in rules]))


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight that occur at least twice in the text, first occurrences included."""

    def of_repeats(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ranked, lambda s: F.transform(s, lambda x, i: F.when(
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"])))
        return covered(F.sort_array(F.array_compact(twice)), WINDOW)

    counted = let(run_hashes(words, WINDOW),
                  lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), of_repeats(w)))
    return F.coalesce(counted, F.lit(0)).cast("long")


def text_statistics(text: Column) -> Column:
    """Counts over one text as a struct of longs; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))

    def of(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            repeated_words(words),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        )
        return F.struct(*[c.cast("long").alias(name) for name, c in zip(STATISTICS, counts, strict=True)])

    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    return let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), lambda w: let(lines, lambda x: of(w, x)))


def judge_quality(docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
                  ratios: tuple[Rule, ...] = RATIO_RULES) -> DataFrame:
    """docs with a column `quality`: the statistics of the text, failed_base, failed_ratio (names of broken rules), kept.

    Every row is returned once, repeated and null rows too; a null or empty text
    has zero words and fails `too_few_words`. A column called `quality` is replaced.
    """
    def verdict(stats: Column) -> Column:
        failed_base, failed_ratio = failed_rules(base, stats), failed_rules(ratios, stats)
        return F.struct(*[stats[name].alias(name) for name in STATISTICS], failed_base.alias("failed_base"),
                        failed_ratio.alias("failed_ratio"),
                        (F.size(failed_base) + F.size(failed_ratio) == 0).alias("kept"))

    return docs.withColumn("quality", let(text_statistics(F.col(text)), verdict))
