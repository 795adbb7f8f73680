"""Areas of any shape where incidents lie close together, by density clustering on a grid.

Places are points on a sphere, sorted into cubes small enough that all points of
one cube are neighbours. A cube with enough cases is therefore dense as a whole,
and only the few places in sparse cubes are compared with what lies around them.
Central places of one cube always belong together, so clusters are components of
cubes. Neighbouring cubes are joined in two rounds: first by comparing a single
place of each, which connects almost all of a crowded area, then by comparing all
places of just those cubes that are still in different components. No round
compares all pairs within a crowded area. Places and cubes grow with the table, so
their joins ask for a merge: small as they look when compressed, copies of them for
every executor would have to be built in the driver's memory.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.schemas import LABEL
from casework.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def _cube(side: float) -> Column:
    """The cube of a point as one number, 20 bits for each axis."""
    steps = [F.floor(F.col(a) / side) + (1 << 19) for a in AXES]
    return reduce(lambda total, step: total * F.lit(1 << 20) + step, steps)


def _adjacent(places: DataFrame) -> DataFrame:
    """Every occupied cube with each occupied one (``near``) that may hold neighbours of its places, itself included."""
    occupied = places.select("cube").distinct()
    moves = [place * F.lit(1 << 20 * (2 - i)) for i, place in enumerate(
        [F.floor(F.col("step") / 25) - 2, F.floor(F.col("step") / 5) % 5 - 2, F.col("step") % 5 - 2])]
    # A cube's number changes by a fixed amount for each step along an axis.
    around = (occupied.select("cube", F.explode(F.sequence(F.lit(0), F.lit(124))).alias("step"))
              .select("cube", (F.col("cube") + reduce(Column.__add__, moves)).alias("near")))
    return around.join(occupied.withColumnRenamed("cube", "near").hint("shuffle_hash"), "near").select("cube", "near")


def _within(chord: float, a: str, b: str) -> Column:
    return reduce(Column.__add__, [(F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}")) ** 2 for axis in AXES]) <= chord * chord


def connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(cube, component) for all ``nodes``, the component being its least cube; ``edges`` (a, b) link cubes.

    Labels spread to neighbours and then jump to their label's own label, so long chains shrink geometrically.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = nodes.select("cube", F.col("cube").alias("component")).checkpoint()
    before = None
    while True:
        offers = both.join(labels.hint("merge"), both["b"] == labels["cube"]).groupBy(F.col("a").alias("cube")).agg(F.min("component").alias("offer"))
        # A component also takes what any of its cubes was offered.
        better = (labels.join(offers.hint("merge"), "cube").where("offer < component").groupBy("component").agg(F.min("offer").alias("offer")))
        moved = labels.join(better.hint("merge"), "component", "left").select("cube", F.least("component", "offer").alias("component"))
        roots = moved.select(F.col("cube").alias("component"), F.col("component").alias("root"))
        jumped = moved.join(roots.hint("merge"), "component", "left").select("cube", F.coalesce("root", "component").alias("component")).checkpoint()
        total = jumped.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:  # components only ever become smaller
            return jumped
        labels, before = jumped, total


def hot_spots(cases: DataFrame, km: float = 10.0, least: int = 5) -> DataFrame:
    """One row per group of places that are linked by steps of at most ``km`` between central cases.

    A case is central if ``least`` cases, itself included, lie within ``km`` of it.
    Rows equal in every column are one case. Columns: latitude and longitude of the
    southernmost central case (the westernmost on a tie), central_cases, cases
    within ``km`` of any central case, and high_severity_cases among those.
    """
    ensure_checkpoint_dir(cases.sparkSession)
    chord = 2 * EARTH_KM * math.sin(km / EARTH_KM / 2)
    side = chord / math.sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    places = (cases.where(usable).distinct().groupBy("latitude", "longitude").agg(F.count("*").alias("n"), F.sum(LABEL).alias("severe"))
              .select("*", *[value.alias(a) for a, value in at.items()])
              .withColumn("cube", _cube(side)).checkpoint())
    adjacent = _adjacent(places).checkpoint()
    point = F.struct("latitude", "longitude", "n", "severe", *AXES, "cube")
    spot = F.struct(*AXES)

    def neighbours(left: DataFrame, pairs: DataFrame, right: DataFrame) -> DataFrame:
        """Rows of ``left`` (cube, p) with those of ``right`` (near, q) whose places lie within reach, over the given pairs of cubes."""
        return left.join(pairs.hint("merge"), "cube").join(right.hint("merge"), "near").where(_within(chord, "p", "q"))

    crowded = places.groupBy("cube").agg((F.sum("n") >= least).alias("dense"))
    marked = places.join(crowded.hint("merge"), "cube")
    others = places.select(F.col("cube").alias("near"), F.struct("n", *AXES).alias("q"))
    counted = (neighbours(marked.where("NOT dense").select("cube", point.alias("p")), adjacent, others)
               .groupBy("p").agg(F.sum("q.n").alias("around")).where(F.col("around") >= least))
    central = marked.where("dense").select(point.alias("p")).unionAll(counted.select("p")).select("p.*").checkpoint()

    cubes, forward = central.select("cube").distinct(), adjacent.where("cube < near")
    single = central.groupBy("cube").agg(F.min(spot).alias("p"))
    edge = [F.col("cube").alias("a"), F.col("near").alias("b")]
    first = neighbours(single, forward, single.select(F.col("cube").alias("near"), F.col("p").alias("q"))).select(*edge).checkpoint()
    component = connected(cubes, first)
    apart = (forward.join(component.hint("merge"), "cube")
             .join(component.select(F.col("cube").alias("near"), F.col("component").alias("other")).hint("merge"), "near")
             .where("component != other").select("cube", "near"))
    second = neighbours(central.select("cube", spot.alias("p")), apart, central.select(F.col("cube").alias("near"), spot.alias("q"))).select(*edge)
    known = central.join(connected(cubes, first.unionAll(second)).hint("merge"), "cube")

    southernmost = F.min(F.struct("latitude", "longitude")).alias("at")
    spots = known.groupBy("component").agg(southernmost, F.sum("n").alias("central_cases"), F.sum("severe").alias("central_severe"))
    rim = places.join(central.select("latitude", "longitude").hint("merge"), ["latitude", "longitude"], "left_anti").select("cube", point.alias("p"))
    added = (neighbours(rim, adjacent, known.select(F.col("cube").alias("near"), spot.alias("q"), "component"))
             .select("component", "p").distinct().groupBy("component").agg(F.sum("p.n").alias("rim_cases"), F.sum("p.severe").alias("rim_severe")))
    return spots.join(added.hint("merge"), "component", "left").select(
        "at.latitude", "at.longitude", "central_cases", (F.col("central_cases") + F.coalesce("rim_cases", F.lit(0))).alias("cases"),
        (F.col("central_severe") + F.coalesce("rim_severe", F.lit(0))).cast("long").alias("high_severity_cases"))
