"""Column expressions shared by the layers and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed through projections by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with a one- or two-digit month and day and a four-digit year.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"
# Year-month-day with a four-digit year and a one- or two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# The words in an injury nature title (or narrative) that name the label's outcomes.
SEVERITY_KEYWORDS = "amput|eye"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(text: Column | str) -> Column:
    """Month/day/year text as a date; anything else (or an impossible date) is NULL.

    Outer spaces are removed first. ISO text, two-digit years and words give
    NULL, and so does a calendar-impossible date such as 2/30/2023.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, US_DATE_FORMAT))


def parse_date_strict(text: Column | str) -> Column:
    """As :func:`parse_date_lenient`, but present text that does not parse raises an error."""
    raw = _col(text)
    parsed = parse_date_lenient(raw)
    return (F.when(raw.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit("unreadable event date: "), raw)).cast("date"))
            .otherwise(parsed))


def cast_date_plain(text: Column | str) -> Column:
    """A format-free date cast: year-month-day text that names a real date, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def parse_date(text: Column | str, fmt: str | None = None) -> Column:
    """Date from text by a format: ``None`` is the plain cast, ``M/d/yyyy`` the staging rule."""
    if fmt is None:
        return cast_date_plain(text)
    if fmt == US_DATE_FORMAT:
        return parse_date_lenient(text)
    t = F.trim(_col(text))
    return F.try_to_date(t, fmt)


def day_of_week_from_sunday(date: Column | str) -> Column:
    """Weekday number with Sunday as 0 and Saturday as 6, as a long."""
    return (F.dayofweek(_col(date)) - 1).cast("long")


def severity_label(amputations: Column | str, lost_eyes: Column | str) -> Column:
    """1 when an amputation or a lost eye was reported, else 0; NULL counts as 0. Never NULL."""
    a, e = _col(amputations), _col(lost_eyes)
    return F.when((F.coalesce(a, F.lit(0.0)) > 0) | (F.coalesce(e, F.lit(0.0)) > 0), 1).otherwise(0).cast("int")


def pct(part: Column | str, whole: Column | str) -> Column:
    """Percentage rounded to two decimals: round(100 * a / b * 100) / 100 in doubles.

    Computed in this order so ties round the same way as the published
    reports; halves round away from zero. NULL when ``whole`` is 0.
    """
    a, b = _col(part).cast("double"), _col(whole).cast("double")
    ratio = F.try_divide(F.lit(100.0) * a, b)
    return F.round(ratio * F.lit(100.0)) / F.lit(100.0)


def keyword_match(text: Column | str, pattern: str = SEVERITY_KEYWORDS) -> Column:
    """True when ``text`` contains ``pattern`` anywhere, ignoring case; False for NULL."""
    return F.coalesce(_col(text).rlike("(?iu)" + pattern), F.lit(False))


def naics_prefix(code: Column | str, digits: int) -> Column:
    """The first ``digits`` characters of the industry code text (all of it if shorter)."""
    return F.substring(_col(code), 1, digits)


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def delivery_lag_days(delivered_at: Column | str, event_date: Column | str) -> Column:
    """Calendar days from the event to the date of delivery (negative if delivered first)."""
    return F.datediff(F.to_date(_col(delivered_at)), _col(event_date)).cast("long")
