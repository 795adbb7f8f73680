"""Combinations of classification codes whose cases are severe more often than any part explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODES = ["event_code", "source_code", "nature_code", "body_part_code"]
#: Least share of all rows that a combination must hold.
MIN_SUPPORT = 0.001


def severe_combinations(cases: DataFrame, label: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent combinations of one to four codes that beat every combination with one code less.

    Rows are first counted per distinct set of four codes, so the fifteen subsets of
    each set are formed once, not per row. A combination that holds the least
    support leaves parts that hold it too, and at most ``15 / min_support`` of them
    exist, which bounds what is compared. NULL codes belong to no combination.
    Columns: the four codes (NULL where not fixed), cases, high_severity_cases and lift.
    """
    sets = cases.groupBy(*CODES).agg(F.count("*").alias("cases"), F.sum(label).alias("severe"))
    subsets = F.explode(F.array(*[F.lit(m) for m in range(1 << len(CODES))])).alias("fixed")
    fixes = lambda bit: F.col("fixed").bitwiseAND(F.lit(1 << bit)) != 0
    complete = [~fixes(bit) | F.col(c).isNotNull() for bit, c in enumerate(CODES)]
    parts = sets.select("*", subsets)
    for condition in complete:
        parts = parts.where(condition)
    counted = (parts.select("fixed", *[F.when(fixes(bit), F.col(c)).alias(c) for bit, c in enumerate(CODES)], "cases", "severe")
               .groupBy("fixed", *CODES).agg(F.sum("cases").alias("cases"), F.sum("severe").alias("severe")))
    everything = counted.where("fixed = 0").select(F.col("cases").alias("all_cases"), F.col("severe").alias("all_severe"))
    frequent = counted.crossJoin(F.broadcast(everything)).where(F.col("cases") >= min_support * F.col("all_cases"))
    # Each combination next to its parts, found by leaving out one fixed code at a time.
    left_out = F.explode(F.array(*[F.lit(b) for b in range(len(CODES))])).alias("bit")
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    whole = frequent.where("fixed != 0").select("*", left_out).where("fixed & shiftleft(1, bit) != 0")
    part_key = F.struct((F.col("fixed") - F.expr("shiftleft(1, bit)")).alias("fixed"),
                        *[F.coalesce(F.when(F.col("bit") != bit, F.col(c)), F.lit(-1)).alias(c) for bit, c in enumerate(CODES)])
    known = frequent.select(F.struct("fixed", *[F.coalesce(c, F.lit(-1)).alias(c) for c in CODES]).alias("part"),
                            F.col("cases").alias("part_cases"), F.col("severe").alias("part_severe"))
    compared = whole.withColumn("part", part_key).join(known, "part")
    return (compared.groupBy("fixed", *CODES, "cases", "severe", "all_cases", "all_severe")
            .agg(F.min((exact("severe", "part_cases") > exact("part_severe", "cases"))).alias("higher")).where("higher")
            .select(*CODES, "cases", F.col("severe").cast("long").alias("high_severity_cases"),
                    (F.col("severe") / F.col("cases") / (F.col("all_severe") / F.col("all_cases"))).alias("lift")))
