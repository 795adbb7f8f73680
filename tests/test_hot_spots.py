"""Hot spots against plain density clustering, on made-up places with a crowded centre, chains and a pole."""

from __future__ import annotations

import math
import random

from casework.operators.hot_spots import hot_spots


def made_up_places():
    rng = random.Random(5)
    places = [(40 + rng.gauss(0, 0.05), -75 + rng.gauss(0, 0.05)) for _ in range(150)]
    places += [(41 + 0.03 * i, -80 + 0.01 * (i % 2)) for i in range(60)]
    places += [(30 + rng.random() * 3, -100 + rng.random() * 3) for _ in range(400)]
    places += [(89.99, lon) for lon in (-170.0, -60.0, 20.0, 110.0, 179.0)]
    places += [(10.0, 179.99), (10.0, -179.99), (10.01, 179.98), (10.01, -179.98), (10.02, 179.99)]
    places += [(50.0, 50.0)] * 6 + [(0.0, 0.0)] * 9 + [(None, None), (95.0, 3.0)]
    return [(n, *place, rng.randint(0, 1)) for n, place in enumerate(places)]


def plain_clusters(rows, km=10.0, least=5):
    rows = [r for r in set(rows) if r[1] is not None and -90 <= r[1] <= 90 and -180 <= r[2] <= 180 and r[1:3] != (0, 0)]

    def distance(a, b):
        p, q, turn = math.radians(a[1]), math.radians(b[1]), math.radians(a[2] - b[2])
        return 2 * 6371 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2))

    near = {r: [s for s in rows if distance(r, s) <= km] for r in rows}
    central, found = {r for r in rows if len(near[r]) >= least}, []
    left = set(central)
    while left:
        spot, edge = set(), [left.pop()]
        while edge:
            at = edge.pop()
            spot.add(at)
            more = [s for s in near[at] if s in left]
            left.difference_update(more)
            edge += more
        cases = {s for r in spot for s in near[r]}
        found.append((*min(r[1:3] for r in spot), len(spot), len(cases), sum(r[3] for r in cases)))
    return sorted(found)


def test_equals_plain_clustering(spark):
    rows = made_up_places()
    cases = spark.createDataFrame(rows + rows[:30], "incident long, latitude double, longitude double, high_severity_outcome int")
    want = plain_clusters(rows)
    assert len(want) > 8
    assert sorted(tuple(r) for r in hot_spots(cases).collect()) == want
    assert hot_spots(cases.limit(0)).count() == 0


def test_no_join_copies_a_table_through_the_driver(spark, capsys):
    cases = spark.createDataFrame(made_up_places()[:200], "incident_id long, latitude double, longitude double, high_severity_outcome int")
    found = hot_spots(cases)
    found.collect()
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
