"""Suggested codes against plain naive Bayes, on reports made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from casework.plans.narrative_codes import suggest_codes_from_narrative
from casework.schemas import DELIVERY_SCHEMA, RAW_NAMES, RAW_SCHEMA

RAW_COLUMNS = {"nature": "nature", "body_part": "part_of_body", "event": "event", "source": "source"}


def made_up_reports(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    vocabulary = ["saw", "Saw", "fell", "LADDER", "roof", "hand", "hot", "oil", "don't", "é", "crane", "42"]
    rows = []
    for n in range(count):
        codes = {c: rng.choice([11, 12, 13, None]) for c in RAW_COLUMNS.values()}
        words = rng.choices(vocabulary, k=rng.randint(0, 12)) + ["cut"] * (codes["nature"] == 11)
        rows.append(dict(codes, id=n, event_date=rng.choice(["3/4/2019", "3/4/2023", None]),
                         final_narrative=None if rng.random() < 0.1 else "-".join(words)))
    return rows


def plain_suggestion(reports, column, narrative):
    rows = [r for r in reports if r["event_date"] == "3/4/2019" and r[column] is not None and r["final_narrative"] is not None]
    if narrative is None or not rows:
        return {}
    words = lambda text: re.findall("[a-z]+", text.lower())
    shares, under = Counter(r[column] for r in rows), {r[column]: Counter() for r in rows}
    for r in rows:
        under[r[column]].update(words(r["final_narrative"]))
    vocabulary = set().union(*under.values())
    scores = {c: math.log(n / len(rows)) + sum(math.log((under[c][w] + 1) / (under[c].total() + len(vocabulary)))
                                               for w in words(narrative) if w in vocabulary) for c, n in shares.items()}
    total = sum(map(math.exp, scores.values()))
    return {c: math.exp(s) / total for c, s in scores.items()}


def folder_of(spark, path, reports, lines):
    spark.createDataFrame([tuple(r.get(c) for c in RAW_NAMES) for r in reports], RAW_SCHEMA).write.parquet(f"{path}/injury_reports.parquet")
    rows = [(1, None, n, *(r.get(c) for c in RAW_NAMES)) for n, r in enumerate(lines)]
    spark.createDataFrame(rows + rows[:3], DELIVERY_SCHEMA).write.parquet(f"{path}/report_updates.parquet")
    return str(path)


def test_suggestions_equal_plain_naive_bayes(spark, tmp_path):
    reports, lines = made_up_reports(200, 1), made_up_reports(60, 2)
    got = suggest_codes_from_narrative(spark, folder_of(spark, tmp_path, reports, lines)).collect()
    assert len(got) == 4 * len(lines)
    for row in got:
        column = RAW_COLUMNS[row["code_system"]]
        line = lines[row["line_number"]]
        want = plain_suggestion(reports, column, line["final_narrative"])
        assert row["given_code"] == line[column]
        if not want:
            assert row["suggested_code"] is None and row["confidence"] is None
        else:
            assert math.isclose(row["confidence"], max(want.values()), rel_tol=1e-9)
            assert math.isclose(want[row["suggested_code"]], max(want.values()), rel_tol=1e-6)


def test_nothing_to_learn_from(spark, tmp_path):
    rows = suggest_codes_from_narrative(spark, folder_of(spark, tmp_path, [], made_up_reports(5, 2))).collect()
    assert len(rows) == 20 and all(r["suggested_code"] is None for r in rows)
