"""Exact length histogram of encoded documents, answering any context limit.

Documents are counted by their encoded length. Sums over the histogram from
its long end then give, for every limit, how many documents exceed it and how
many tokens remain when they are cut there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths per block; sums run within blocks and over block totals, so no task sees the whole histogram.
BLOCK = 4096


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Documents per encoded length: columns n_tokens and documents. Null lengths count as zero."""
    return (lengths.groupBy(F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("n_tokens"))
            .agg(F.count("*").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per length that occurs.

    Columns: n_tokens (the limit), documents (of exactly that length),
    documents_longer, tokens_longer (all tokens of longer documents),
    truncated_tokens (tokens left when every document is cut at the limit) and
    share_within (share of documents no longer than the limit, so the q-quantile
    is the first limit whose share reaches q). A limit between two rows cuts the
    same documents as the next lower row: its truncated total is that row's plus
    documents_longer for every token above it. An empty histogram gives no rows.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = histogram.withColumn("block", block).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    totals = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select("block", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"),
                           *(F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(totals, "block")
            .withColumn("documents_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("d_above"))
            .withColumn("tokens_longer", F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_above"))
            .select("n_tokens", "documents", "documents_longer", "tokens_longer",
                    (F.col("t_all") - F.col("tokens_longer")
                     + F.col("n_tokens") * F.col("documents_longer")).alias("truncated_tokens"),
                    (1 - F.col("documents_longer") / F.col("d_all")).alias("share_within")))
