"""The three cleaning layers: staging, cases and model features.

Each layer is one projection (plus a filter on the strict path), so a chain
of layers compiles to a single narrow stage with no shuffle; the optimizer
collapses the projections and prunes unused raw columns at the scan.

Two staging variants exist. The lenient one keeps every raw row and turns an
unreadable date into NULL; the strict one fails on unreadable date text and
drops rows without a date. The case and feature layers work on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.columns import (SEVERITY_KEYWORDS, day_of_week_from_sunday, keyword_match,
                                        naics_prefix, parse_date_lenient, parse_date_strict, severity_label)
from casework.schemas import (CASE_COLUMNS, COUNT_COLUMNS, FEATURE_COLUMNS, FILLED_FEATURE_COLUMNS, LABEL,
                              RAW_TO_STAGING, STAGING_COLUMNS, STAGING_STRICT_COLUMNS, TITLE_COLUMNS,
                              TRAINING_COLUMNS)

UNKNOWN = "Unknown"


def _staging_exprs(raw: DataFrame, strict: bool) -> dict[str, F.Column]:
    exprs = {}
    for raw_name, name in RAW_TO_STAGING.items():
        c = F.col(raw_name)
        if name == "incident_id":
            c = c.cast("long").cast("string")
        elif name == "event_date":
            c = parse_date_strict(c) if strict else parse_date_lenient(c)
        elif name == "primary_naics":
            c = c.cast("string")
        elif name in COUNT_COLUMNS:
            c = F.coalesce(c.cast("double"), F.lit(0.0))
        exprs[name] = c.alias(name)
    return exprs


def staging(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Lenient staging: the 24 report columns renamed, date parsed leniently, counts NULL -> 0.

    Keeps every row, repeats included; the outcome counts come last. Columns
    named in ``carry`` (such as delivery bookkeeping) are kept in front.
    """
    exprs = _staging_exprs(raw, strict=False)
    return raw.select(*(carry or []), *[exprs[c] for c in STAGING_COLUMNS])


def staging_strict(raw: DataFrame) -> DataFrame:
    """Strict staging: as :func:`staging`, but unreadable date text raises and NULL dates are dropped."""
    exprs = _staging_exprs(raw, strict=True)
    return raw.select([exprs[c] for c in STAGING_STRICT_COLUMNS]).where(F.col("event_date").isNotNull())


def quarantine_bad_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose event date text is present but unreadable, all 28 columns unchanged."""
    return raw.where(F.col("event_date").isNotNull() & parse_date_lenient("event_date").isNull())


def without_bad_dates(raw: DataFrame) -> DataFrame:
    """The raw rows that :func:`quarantine_bad_dates` leaves in place."""
    return raw.where(F.col("event_date").isNull() | parse_date_lenient("event_date").isNotNull())


def injury_cases(staged: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Case table: staging plus calendar parts, industry prefixes and the high-severity label.

    The five classification codes and the federal/state flag are dropped.
    Columns named in ``carry`` are kept in front.
    """
    d = F.col("event_date")
    derived = {
        "event_year": F.year(d).cast("long"),
        "event_month": F.month(d).cast("long"),
        "event_day_of_week": day_of_week_from_sunday(d),
        "naics_2_digit": naics_prefix("primary_naics", 2),
        "naics_3_digit": naics_prefix("primary_naics", 3),
        LABEL: severity_label("amputation_count", "loss_of_eye_count"),
    }
    return staged.select(*(carry or []),
                         *[(derived[c] if c in derived else F.col(c)).alias(c) for c in CASE_COLUMNS])


def ml_features(cases: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Model feature table: keys, calendar, state, industry code and prefixes, titles, label.

    The label-defining counts and the narrative are left out by allow-list;
    NULLs stay NULL. Columns named in ``carry`` are kept in front.
    """
    return cases.select(*(carry or []), *FEATURE_COLUMNS)


def ml_features_filled(cases: DataFrame) -> DataFrame:
    """Script-path features: rows with a year, missing categories as ``Unknown``, narrative NULL -> ''."""
    fills = {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in ["state", "naics_2_digit", "naics_3_digit",
                                                                *TITLE_COLUMNS]}
    fills["final_narrative"] = F.coalesce(F.col("final_narrative"), F.lit(""))
    kept = cases.where(F.col("event_year").isNotNull() & F.col(LABEL).isNotNull())
    return kept.select([(fills[c] if c in fills else F.col(c)).alias(c) for c in FILLED_FEATURE_COLUMNS])


def training_frame(features: DataFrame) -> DataFrame:
    """The split year, the ten predictors and the label."""
    return features.select(*TRAINING_COLUMNS)


def keyword_flags(features: DataFrame, pattern: str | None = None) -> DataFrame:
    """Feature rows with ``keyword_match``: the nature title names an outcome word."""
    return features.select("incident_id", "event_date", "nature_title", LABEL,
                           keyword_match("nature_title", pattern or SEVERITY_KEYWORDS).alias("keyword_match"))

