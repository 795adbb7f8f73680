"""Document quality rules as a cascade that stops at the first rejection.

Each rule's running time and rejection rate are measured on a bounded sample.
Rules then run in order of rejections per second inside one conditional
expression, so a document that a cheap rule rejects never reaches a dear one.
The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
SPACE = r"[ \t\n\x0B\f\r]"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Rows of the sample on which costs and rejections are measured.
SAMPLE_ROWS = 2_000


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Characters that belong to words."""
    text = F.coalesce(text, F.lit(""))
    return F.length(F.translate(text, SPACE_CHARS, "")).cast("long")


def count_chars(text: Column, chars: str) -> Column:
    """How often any of ``chars`` occurs."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(SPACE.replace("[", "[^", 1)))
    return let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def repeated_words(text: Column, window: int = 3) -> Column:
    """Words inside any ``window``-word stretch that occurs at least twice, its first occurrence included."""
    def covered(found: Column) -> Column:
        """Words under the windows that start at the sorted positions ``found``."""
        gaps = F.transform(found, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(found, i + 1) - at, F.lit(window))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(w: Column) -> Column:
        def windows() -> Column:
            return F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.struct(
                F.xxhash64(*(F.get(w, i + k) for k in range(window))).alias("hash"), i.cast("int").alias("at")))

        def repeated(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i + 1)["hash"])
                             | ((i > 0) & (x["hash"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"])))
            return let(F.sort_array(F.transform(F.coalesce(twice, F.array()), lambda x: x["at"])), covered)

        return F.when(F.size(w) > window, let(F.sort_array(windows()), repeated)).otherwise(F.lit(0).cast("long"))

    return let(words(text), count)


@dataclass(frozen=True)
class Rule:
    """A named condition on a text that rejects it when true."""

    name: str
    rejects: object


def share(part, whole, limit: float):
    """A condition: ``part`` of a text is more than ``limit`` times its ``whole``."""
    return lambda text: part(text) > limit * whole(text)


#: Rules that every kept document passes.
RULES = [
    Rule("too_few_words", lambda text: word_count(text) < 50),
    Rule("repeated_words", share(repeated_words, word_count, 0.5)),
    Rule("symbols", share(lambda text: count_chars(text, SYMBOLS), word_count, 0.3)),
    Rule("repeated_lines", share(repeated_lines, lambda text: F.size(F.split(F.coalesce(text, F.lit("")), "\n")), 0.5)),
    Rule("exclamations", share(lambda text: count_chars(text, "!"), word_count, 0.5)),
    Rule("word_length", lambda text: ~(word_chars(text) / F.greatest(word_count(text), F.lit(1))).between(2, 20)),
]


def measure(docs: DataFrame, rules: list[Rule], text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[tuple[Rule, float, float]]:
    """Each rule with its seconds and its share of rejected rows on the first ``sample_rows`` rows.

    Only the verdicts are collected, so Spark reads no more partitions than hold
    the sample and moves no text. The first rule runs once untimed, so that it
    isn't charged for opening the table.
    """
    measured = []
    for rule in [*rules[:1], *rules]:
        verdict = F.coalesce(rule.rejects(F.col(text_col)), F.lit(False)).alias("rejected")
        start = time.perf_counter()
        verdicts = [row["rejected"] for row in docs.select(verdict).limit(sample_rows).collect()]
        measured.append((rule, time.perf_counter() - start, sum(verdicts) / max(len(verdicts), 1)))
    return measured[1:]


def order_rules(measured: list[tuple[Rule, float, float]]) -> list[Rule]:
    """The rules by rejections per second, the best first."""
    return [rule for rule, seconds, rejected in sorted(measured, key=lambda m: -m[2] / max(m[1], 1e-9))]


def first_rejection(text: Column, rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a text, later rules not being evaluated; null if none does."""
    return reduce(lambda rest, rule: F.when(rule.rejects(text), F.lit(rule.name)).otherwise(rest),
                  reversed(rules), F.lit(None).cast("string"))


def judge(docs: DataFrame, rules: list[Rule] | None = None, text_col: str = "text", result_col: str = "rejected_by",
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every row with ``result_col``: a rule that rejects its text, or null if the text passes.

    An existing column of that name is replaced. Null and empty texts have no
    words and are judged as such. Repeated rows get the same verdict; a table
    without rows gives none.
    """
    rules = order_rules(measure(docs, RULES if rules is None else rules, text_col, sample_rows))
    return docs.withColumn(result_col, first_rejection(F.col(text_col), rules))
