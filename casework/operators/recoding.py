"""When titles came into or went out of use for their codes: change points of monthly shares."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each code system with its code and title column.
SYSTEMS = {"nature": ("nature_code", "nature_title"), "body_part": ("body_part_code", "body_part_title"),
           "event": ("event_code", "event_title"), "source": ("source_code", "source_title")}
#: What a further period has to gain in twice the log-likelihood.
CUT_COST = 20.0


def cheapest_cuts(rows: np.ndarray, hits: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """The positions at which cutting a series of months gives the cheapest periods of constant share."""
    total, found = np.append(0, np.cumsum(rows)), np.append(0, np.cumsum(hits))
    best, back = np.zeros(len(rows) + 1), np.zeros(len(rows) + 1, int)
    best[0] = -cut_cost
    part = lambda count, of: np.where(count > 0, count * np.log(np.maximum(count, 1) / of), 0.0)
    for end in range(1, len(rows) + 1):
        n, k = total[end] - total[:end], found[end] - found[:end]
        cost = best[:end] + cut_cost - 2 * (part(k, n) + part(n - k, n))
        back[end] = cost.argmin()
        best[end] = cost[back[end]]
    cuts, at = [], back[len(rows)]
    while at:
        cuts.append(int(at))
        at = back[at]
    return cuts[::-1]


def _breaks(months: pd.DataFrame) -> pd.DataFrame:
    """The cuts of every title of one code, from its rows per month and title."""
    system, code = months["code_system"].iat[0], months["code"].iat[0]
    totals = months.groupby("month")["n"].sum().sort_index()
    found = []
    for title, own in months.groupby("title"):
        hits = own.set_index("month")["n"].reindex(totals.index, fill_value=0).to_numpy()
        cuts = cheapest_cuts(totals.to_numpy(), hits)
        edges = [0, *cuts, len(totals)]
        shares = [hits[a:b].sum() / totals.to_numpy()[a:b].sum() for a, b in zip(edges, edges[1:])]
        found += [(system, code, title, totals.index[cut], *pair) for cut, pair in zip(cuts, zip(shares, shares[1:]))]
    return pd.DataFrame(found, columns=["code_system", "code", "title", "break_month", "share_before", "share_after"])


def title_breaks(staged: DataFrame) -> DataFrame:
    """Every month from which on a title's share among its code's rows differs from before, with both shares.

    Rows are counted per month, code and title first; a task then sees the months
    of one code, whose number does not grow with the rows.
    """
    titles = F.array(*[F.struct(F.lit(system).alias("code_system"), F.col(code).cast("long").alias("code"), F.col(title).alias("title"))
                       for system, (code, title) in SYSTEMS.items()])
    months = (staged.where("event_date IS NOT NULL").select(F.trunc("event_date", "month").alias("month"), F.inline(titles))
              .where("code IS NOT NULL AND title IS NOT NULL").groupBy("code_system", "code", "title", "month").agg(F.count("*").alias("n")))
    return months.groupBy("code_system", "code").applyInPandas(
        _breaks, "code_system string, code long, title string, break_month date, share_before double, share_after double")
