"""Approximate aggregates: distinct counts and heavy hitters with fixed-size state per group.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group whose size is
set by the error bound, not by the number of distinct values, so a state
with millions of employers costs the same memory as one with ten.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketch; at 1 % the 5 % bound holds with wide margin.
DISTINCT_RSD = 0.01


def approx_distinct_by_group(df: DataFrame, group: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` texts per ``group`` (NULL group included)."""
    return (df.groupBy(group)
            .agg(F.approx_count_distinct(value, rsd).cast("long").alias("distinct_" + value + "s"))
            .orderBy(F.col(group).asc_nulls_last()))


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` (NULL left out) on at least ``min_share`` of all rows, largest first.

    The counts are exact grouped counts (map-side partial aggregation makes a
    hot value cheap), so every value above the threshold is listed and none
    below it. The row total is a scalar subquery computed once and compared
    against each group; no join or global window is needed.
    """
    share = Fraction(min_share).limit_denominator(1_000_000)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("cases_estimate")))
    # Compare in integers (count * q >= p * total) so a value on exactly the threshold is kept.
    enough = F.col("cases_estimate") * F.lit(share.denominator) >= F.lit(share.numerator) * total
    return counts.where(enough).orderBy(F.col("cases_estimate").desc(), F.col(column).asc())
