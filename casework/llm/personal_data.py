"""Personal data in texts: fixed formats, and boosted trees for what the formats miss.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
formats are always found. Beyond these, broad generators propose overlapping
spans: anything around an at sign, long digit groups, IPv6 addresses, and long
mixed strings such as access tokens. Those that a word in front names, as in
"call (555) 010-9999", are personal data, and so are IPv6 addresses.
Gradient-boosted trees find those without such a word, for example an access key
in the middle of a sentence. They learn what named spans look like from all
proposals of the table outside the fixed formats, and never see the naming words
themselves. Each kind's threshold is set on the same proposals. The trees become
one SQL expression, so texts are scored where they are read.

The work grows in proportion to a text and its spans: places come from running
totals, and overlaps are looked up by binary search.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.quality_rules import let

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = (*KINDS, "secret")

# Each format matches what its plain form does. Possessive repeats, and starts only at the head of a run
# or where the last match ended, keep long runs of characters from being searched from every position.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

AROUND_AT = r"(?<![^\s@])[^\s@]++@[^\s@]++"
DIGIT_GROUPS = r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+(?![A-Za-z])"
MIXED_STRING = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{14,}+"
# Addresses in the ranges in use: global, private, link-local and multicast.
IPV6 = (r"(?i)(?<![a-z0-9:.])(?:[23][0-9a-f]{3}|f[c-f][0-9a-f]{2})(?=:)(?::[0-9a-f]{1,4})*+"
        r"(?:::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*+)?+)?+(?![a-z0-9])")
#: Payment cards with fewer than 16 digits.
SHORT_CARD = r"^(3[47][0-9]{13}|3[068][0-9]{12})$"
DATE = r"^((19|20)[0-9]{2}[-. ][0-9]{1,2}[-. ][0-9]{1,2}|[0-9]{1,2}[-. ][0-9]{1,2}[-. ](19|20)[0-9]{2})(?![0-9])"
#: Words that name a span of each kind in front of it.
NAMES = {
    "email": r"(?i)\b(e-?mail|mail|mailto|courriel|correo)(\W+(me|us|at|to|is|address))*\W*$",
    "card": r"(?i)\b(card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta)(\W+(number|no|nr|is))*\W*$",
    "phone": (r"(?i)\b(call|dial|phone|telephone|tel|mobile|cell|fax|telefon|handy|t[eé]l[eé]phone|t[eé]l|tel[eé]fono|m[oó]vil)"
              r"(\W+(me|us|at|on|is|number|no|nr))*\W*$"),
    "secret": r"(?i)(password|passwd|token|secret|api[_-]?key)\W*$",
}

SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
FEATURES = ["chars", "digits", "letters", "distinct", "dots", "has_at", "has_plus", "luhn", "after_number", "is_secret", "joints", "dashes"]
TREES, DEPTH = 10, 3
#: Least share of named spans among the proposals of one score. Spans without a name are not known to be
#: harmless, so spans of a look that is named as often as not are taken for personal data.
NAMED_SHARE = 0.5
#: Running results are taken over blocks of this many values, and texts are cut from pieces of so many characters.
BLOCK, PIECE_CHARS = 64, 4_096


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn checksum."""
    def total(number: Column) -> Column:
        figures = F.transform(F.split(number, ""), lambda d: d.try_cast("int"))  # a value without digits gives null
        doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
        return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))

    return let(F.reverse(digits(value)), total) % 10 == 0


def _empty() -> Column:
    return F.array().cast(SPAN)


def running(values: Column, combine) -> Column:
    """For each of an array's whole numbers the combination (a sum or maximum from 0 on) of those before it."""
    over = lambda part: F.aggregate(part, F.lit(0), combine)

    def from_blocks(blocks: Column) -> Column:
        earlier = F.transform(blocks, lambda _, b: over(F.slice(blocks, 1, b)))
        return let(earlier, lambda e: F.transform(values, lambda _, i: combine(
            F.get(e, F.floor(i / BLOCK).cast("int")), over(F.slice(values, i - i % BLOCK + 1, i % BLOCK)))))

    numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
    return let(F.transform(numbers, lambda b: over(F.slice(values, b * BLOCK + 1, BLOCK))), from_blocks)


def find(text: Column, pattern: str, kind, needed: str | None = None, valid=None) -> Column:
    """The matches of a pattern that are valid, with their places in characters and the text in front of them.

    ``needed`` is a pattern or character without which a text is not searched.
    """
    def places(m: Column, before: Column) -> Column:
        def span(i: Column) -> Column:
            value, gap = F.get(m["found"], i), F.get(m["gaps"], i)
            start = F.get(before, i) + F.length(gap)
            return F.struct((kind(value) if callable(kind) else F.lit(kind)).alias("kind"), start.alias("start"),
                            (start + F.length(value)).alias("end"), value.alias("value"), F.right(gap, F.lit(20)).alias("before"))

        numbers = F.transform(m["found"], lambda _, i: i)
        chosen = F.filter(numbers, lambda i: valid(F.get(m["found"], i))) if valid else numbers
        return F.transform(chosen, span)

    def located(m: Column) -> Column:
        sizes = F.transform(m["found"], lambda value, i: F.length(F.get(m["gaps"], i)) + F.length(value))
        return let(let(sizes, lambda x: running(x, lambda a, b: a + b)), lambda before: places(m, before))

    matches = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                       F.split(text, pattern, -1).alias("gaps"))
    spans = let(matches, located).cast(SPAN)
    return F.when(text.rlike(needed), spans).otherwise(_empty()) if needed else spans


def fixed_formats(text: Column) -> Column:
    """All spans of the fixed formats, by kind as in KINDS and then by place; an empty array for a null text."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        find(text, EMAIL, "email", "@"),
        find(text, IP, "ip", r"[0-9]\.[0-9]", lambda v: v.rlike(IP_PARTS)),
        find(text, CARD, "card", "[0-9]{2}|[0-9][ -][0-9]", lambda v: F.length(digits(v)).between(16, 19) & luhn(v)),
        find(text, PHONE, "phone", r"\+[0-9]", lambda v: F.length(digits(v)).between(8, 15)))


def digit_kind(value: Column) -> Column:
    """Whether a digit group would be a payment card or a phone number."""
    short = digits(value).rlike(SHORT_CARD) & luhn(value)
    return F.when((F.length(digits(value)) >= 16) | short, "card").otherwise("phone")


def is_ipv6(value: Column) -> Column:
    groups = F.size(F.array_remove(F.split(value, ":"), ""))
    return F.when(value.contains("::"), groups < 8).otherwise(groups == 8) & value.rlike("[0-9]")


def proposals(text: Column) -> Column:
    """Spans that may be personal data, many of them not, which may overlap each other."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        find(text, AROUND_AT, "email", "@"),
        find(text, DIGIT_GROUPS, digit_kind, "[0-9]"),
        find(text, IPV6, "ip", "::|(?:[0-9A-Fa-f]{1,4}:){7}", is_ipv6),
        find(text, MIXED_STRING, "secret", "[0-9]"))


def named(span: Column) -> Column:
    """Whether a proposal is surely personal data: a word in front names its kind, or it is an IPv6 address.

    Numbers that fail the checksum are no payment cards, and dates no phone numbers.
    """
    says = lambda kind: (span["kind"] == kind) & span["before"].rlike(NAMES[kind])
    return ((span["kind"] == "ip") | says("secret") | says("email") | (says("card") & luhn(span["value"]))
            | (says("phone") & ~span["value"].rlike(DATE)))


def by_kind(spans: Column) -> Column:
    """The spans of each kind as a field of its own. Those of one kind come from one pattern, so they are in order and apart."""
    return F.struct(*(F.filter(spans, lambda s: s["kind"] == kind).alias(kind) for kind in ADDED_KINDS))


def meeting(spans: Column, s: Column) -> Column:
    """Those of some spans, in order and apart, that overlap a given one."""
    def leading(holds) -> Column:
        """How many spans at the front pass a test that only they pass."""
        steps = F.array(*(F.lit(1 << n) for n in range(28, -1, -1)))
        return F.aggregate(steps, F.lit(0), lambda n, step: F.when(holds(F.get(spans, n + step - 1)), n + step).otherwise(n))

    def between(first: Column) -> Column:
        return F.slice(spans, first + 1, F.greatest(leading(lambda o: o["start"] < s["end"]) - first, F.lit(0)))

    return F.when(F.size(spans) > 0, let(leading(lambda o: o["end"] <= s["start"]), between)).otherwise(spans)


def free_proposals(text: Column, fixed: Column) -> Column:
    """The proposals of a text that overlap none of its spans of fixed formats."""
    def free(groups: Column) -> Column:
        return F.filter(proposals(text), lambda s: ~reduce(or_, (F.size(meeting(groups[kind], s)) > 0 for kind in KINDS)))

    return let(by_kind(fixed), free)


def features(span: Column) -> dict[str, Column]:
    """Format and context of a span as numbers.

    Secrets are told by their make-up alone, as every service has keys of its
    own length and letters: whether letters and digits touch, and the dashes.
    """
    value, secret = span["value"], span["kind"] == "secret"
    size = F.length(value)
    count = lambda characters: size - F.length(F.translate(value, characters, ""))
    look = (size, F.length(digits(value)), F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
            F.size(F.array_distinct(F.split(value, ""))) / size, count("."), value.contains("@"), value.contains("+"), luhn(value),
            span["before"].rlike(r"[0-9]\W*$"))
    made_up = (value.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]"), count("-_"))
    return dict(zip(FEATURES, [*(F.when(secret, 0.0).otherwise(c.cast("double")) for c in look), secret.cast("double"),
                               *(F.when(secret, c.cast("double")).otherwise(0.0) for c in made_up)]))


def tree_expression(model: GBTClassificationModel, values: dict[str, Column]) -> Column:
    """The model's score of the given feature values as one expression."""
    lines = [line.strip() for line in model.toDebugString.splitlines()[1:] if line.strip()]
    names = list(values)

    def node() -> Column:
        line = lines.pop(0)
        if leaf := re.match(r"Predict: (\S+)", line):
            return F.lit(float(leaf[1]))
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        below = node()
        lines.pop(0)  # Else
        return F.when(values[names[int(feature)]] <= float(limit), below).otherwise(node())

    score = F.lit(0.0)
    while lines:
        weight = float(re.match(r"Tree \d+ \(weight (\S+)\):", lines.pop(0))[1])
        score = score + weight * node()
    return score


def train(docs: DataFrame, text_col: str = "text"):
    """Learn from all proposals of the documents that no fixed format covers.

    Proposals with the same features are counted together, so what the trees pass
    over many times grows with the variety of proposals and not with their number.
    Gives the model and each kind's threshold, or (None, {}) where none or all
    of them are named.
    """
    text = F.col("text")
    found = (docs.select(F.col(text_col).alias("text")).where(text.rlike("[0-9@]"))
             .select(F.explode(let(fixed_formats(text), lambda fixed: free_proposals(text, fixed))).alias("span")))
    described = found.select(F.col("span")["kind"].alias("kind"), named(F.col("span")).cast("double").alias("label"),
                            *(c.alias(n) for n, c in features(F.col("span")).items()))
    alike = described.groupBy(described.columns).agg(F.count("*").cast("double").alias("n")).cache()
    try:
        if alike.select("label").distinct().count() < 2:
            return None, {}
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="n").fit(vectors.transform(alike))
        score = F.round(tree_expression(model, {n: F.col(n) for n in FEATURES}), 6)
        levels = (alike.groupBy("kind", score.alias("score"))
                  .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect())
    finally:
        alike.unpersist()
    thresholds = {}
    for kind in ADDED_KINDS:  # a few scores per kind, as the trees have few leaves
        for level in sorted((x for x in levels if x["kind"] == kind), key=lambda x: -x["score"]):
            if level["right"] < NAMED_SHARE * level["n"]:
                break
            thresholds[kind] = level["score"] - 1e-6
    return model, thresholds


def find_personal_data(docs: DataFrame, text_col: str = "text", fixed_col: str = "fixed_spans", spans_col: str = "spans") -> DataFrame:
    """Every row with its spans of fixed formats and with all its spans, named ones and those the trees add included.

    A span has kind, start and end (in characters, end exclusive), value and
    before. Added spans never overlap a fixed one or a better added one; named ones are the best. Null and
    empty texts have no spans; existing columns of the two names are replaced.
    """
    model, thresholds = train(docs, text_col)
    docs = docs.withColumn(fixed_col, fixed_formats(F.col(text_col)))
    score = lambda s: tree_expression(model, features(s)) if model else F.lit(0.0)

    def added(fixed: Column) -> Column:
        scored = F.transform(free_proposals(F.col(text_col), fixed), lambda s: F.struct(
            named(s).alias("named"), score(s).alias("score"), *(s[x].alias(x) for x in ("kind", "start", "end")), s.alias("span")))
        limit = lambda kind: F.coalesce(*(F.when(kind == k, F.lit(t)) for k, t in thresholds.items()), F.lit(float("inf")))
        good = F.filter(scored, lambda s: s["named"] | (s["score"] >= limit(s["kind"])))
        # At equal scores the longer span wins, then the earlier one.
        rank = lambda s: F.struct(~s["named"], -s["score"], s["start"] - s["end"], s["start"], s["kind"])
        beaten = lambda groups, s: reduce(or_, (F.exists(meeting(groups[kind], s), lambda o: rank(o) < rank(s)) for kind in ADDED_KINDS))
        return let(good, lambda all_: let(by_kind(all_), lambda groups: F.transform(
            F.filter(all_, lambda s: ~beaten(groups, s)), lambda s: s["span"])))

    more = F.when(F.col(text_col).rlike("[0-9@]"), let(F.col(fixed_col), added)).otherwise(_empty())
    order = F.array(*map(F.lit, ADDED_KINDS))
    by_place = lambda spans: F.transform(F.sort_array(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("k"), s["start"].alias("at"), s.alias("span")))), lambda s: s["span"])
    return docs.withColumn(spans_col, by_place(F.concat(F.col(fixed_col), more)))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with a tag such as <EMAIL> in place of each span of personal data; all rows and columns stay."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / PIECE_CHARS).cast("int")),
                         lambda n: F.substring(text, n * PIECE_CHARS + 1, F.lit(PIECE_CHARS)))

    def cleaned(spans: Column, ends: Column, pieces: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            """The text between two places, cut from the pieces that hold it."""
            first = F.floor(start / PIECE_CHARS).cast("int")
            near = F.slice(pieces, first + 1, F.floor(end / PIECE_CHARS).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * PIECE_CHARS + 1, end - start)

        parts = F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(ends, i), F.concat(
            part(F.get(ends, i), s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise(""))
        return F.concat(F.array_join(parts, ""), part(F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    def with_ends(spans: Column) -> Column:
        ends = let(F.transform(spans, lambda s: s["end"]), lambda x: running(x, lambda a, b: F.greatest(a, b)))
        return let(ends, lambda e: let(pieces, lambda p: cleaned(spans, e, p)))

    found = find_personal_data(docs, text_col, "__fixed", "__spans")
    by_start = F.sort_array(F.transform("__spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.withColumn(text_col, F.when(F.size("__spans") > 0, let(by_start, with_ends)).otherwise(F.col(text_col))).select(docs.columns)
