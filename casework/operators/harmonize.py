"""Title harmonisation: one canonical title per classification code across the 2024 recoding.

From event year 2024 on, many titles were reworded, re-spaced or re-cased
while their codes kept their meaning. The canonical title of a code is the
title text it carried most often before 2024 (ties to the smaller text); a
code first seen from 2024 takes its most frequent title with outer spaces
removed. Rows without a code keep their title, outer spaces removed.

The mapping is built from grouped counts (one row per code and title text),
so its size follows the code lists, not the row count, and it can be joined
back to any layer to replace titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Classification systems of staging: name, code column, title column.
HARMONIZED_SYSTEMS = [
    ("nature", "nature_code", "nature_title"),
    ("body_part", "body_part_code", "body_part_title"),
    ("event", "event_code", "event_title"),
    ("source", "source_code", "source_title"),
    ("secondary_source", "secondary_source_code", "secondary_source_title"),
]
RECODING_YEAR = 2024


def title_mapping(staged: DataFrame) -> DataFrame:
    """(code_system, code, title, canonical_title, rows_before, rows_from) for every title text seen."""
    year = F.year("event_date")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("code_system"), F.col(code).cast("long").alias("code"),
                 F.col(title).alias("title"))
        for name, code, title in HARMONIZED_SYSTEMS]))
    counts = (staged.select(year.alias("y"), pairs.alias("p")).select("y", "p.*")
              .where(F.col("title").isNotNull())
              .groupBy("code_system", "code", "title")
              .agg(F.count_if(F.col("y") < RECODING_YEAR).cast("long").alias("rows_before"),
                   F.count(F.lit(1)).alias("rows")))
    ranked = Window.partitionBy("code_system", "code").orderBy(
        F.col("rows_before").desc(), F.col("rows").desc(), F.col("title").asc())
    best = F.first(F.when(F.col("rows_before") > 0, F.col("title")).otherwise(F.trim("title"))).over(ranked)
    canonical = F.when(F.col("code").isNull(), F.trim("title")).otherwise(best)
    return (counts.withColumn("canonical_title", canonical)
            .select("code_system", "code", "title", "canonical_title", "rows_before",
                    (F.col("rows") - F.col("rows_before")).alias("rows_from"))
            .orderBy("code_system", F.col("code").asc_nulls_last(), "title"))


def harmonize_titles(staged: DataFrame, mapping: DataFrame, systems: list[str] | None = None) -> DataFrame:
    """Replace each staging title by its canonical title (joined per system on code and title).

    The mapping has one row per code and title text, so each join's small
    side is bounded by the code lists and is broadcast under Spark's size
    threshold. ``systems`` limits the replacement to some classifications.
    """
    out = staged
    for name, code, title in HARMONIZED_SYSTEMS:
        if systems is not None and name not in systems:
            continue
        m = (mapping.where(F.col("code_system") == name)
             .select(F.col("code").alias(f"_{name}_code"), F.col("title").alias(f"_{name}_title"),
                     F.col("canonical_title").alias(f"_{name}_canonical")))
        cond = (F.col(code).cast("long").eqNullSafe(F.col(f"_{name}_code"))
                & (F.col(title) == F.col(f"_{name}_title")))
        out = (out.join(m, cond, "left")
               .withColumn(title, F.coalesce(F.col(f"_{name}_canonical"), F.col(title)))
               .drop(f"_{name}_code", f"_{name}_title", f"_{name}_canonical"))
    return out


# Employer names are matched on a key: case-folded, outer spaces and punctuation removed, these
# abbreviations spelled out, and these legal-form words dropped from the end of the name.
EMPLOYER_ABBREVIATIONS = {"svc": "service", "svcs": "services", "mfg": "manufacturing", "bros": "brothers",
                          "intl": "international"}
LEGAL_FORM_WORDS = ["inc", "incorporated", "llc", "ltd", "limited", "corp", "corporation", "co", "company"]


def employer_key(name: F.Column | str) -> F.Column:
    """Matching key of an employer name (NULL stays NULL); see the word lists above."""
    text = F.lower(F.trim(F.col(name) if isinstance(name, str) else name))
    text = F.regexp_replace(text, r"[.,'’]", "")
    text = F.regexp_replace(text, r"\s+", " ")
    for short, full in EMPLOYER_ABBREVIATIONS.items():
        text = F.regexp_replace(text, rf"\b{short}\b", full)
    text = F.regexp_replace(text, r"( (" + "|".join(LEGAL_FORM_WORDS) + r"))+$", "")
    return F.trim(text)


def employer_variants(cases: DataFrame) -> DataFrame:
    """Per employer text: its key, the key's canonical spelling (its most frequent text) and counts.

    Only grouped rows (one per distinct text) are ranked, so a hot employer
    costs one row per spelling, not one per report.
    """
    variants = (cases.where(F.col("employer").isNotNull())
                .groupBy("employer", employer_key("employer").alias("employer_key"))
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("high_severity_outcome").cast("long").alias("high")))
    ranked = Window.partitionBy("employer_key").orderBy(F.col("rows").desc(), F.col("employer").asc())
    return variants.withColumn("canonical_employer", F.first("employer").over(ranked))


def harmonized_top_employers(cases: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` employers with most reports after merging spelling variants, with high-severity counts."""
    variants = employer_variants(cases)
    return (variants.groupBy("employer_key")
            .agg(F.first("canonical_employer").alias("employer"), F.sum("rows").alias("cases"),
                 F.sum("high").cast("long").alias("high_severity_cases"),
                 F.count(F.lit(1)).cast("long").alias("spellings"))
            .select("employer", "cases", "high_severity_cases", "spellings")
            .orderBy(F.col("cases").desc(), F.col("employer").asc())
            .limit(k))
