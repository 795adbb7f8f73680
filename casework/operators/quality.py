"""Data contracts between layers.

A check returns its violations and passes when there are none. Summaries
count violations of all layers with one conditional aggregation (a single scan),
and the uniqueness check is a grouped count whose partial aggregation keeps a
hot key on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.schemas import LABEL

ACCEPTED_LABELS = [0, 1]
KEY_PAIR = ["incident_id", "event_date"]

# Declared checks per layer: not-null columns, columns with accepted values, unique column combinations.
LAYER_CHECKS: dict[str, dict] = {
    "staging": {"not_null": ["incident_id", "event_date"], "accepted_values": {}, "unique": [KEY_PAIR]},
    "injury_cases": {"not_null": ["incident_id", "event_date", LABEL],
                     "accepted_values": {LABEL: ACCEPTED_LABELS}, "unique": []},
    "ml_features": {"not_null": ["incident_id", "event_date", LABEL],
                    "accepted_values": {LABEL: ACCEPTED_LABELS}, "unique": []},
}

SUMMARY_COLUMNS = ["layer", "check", "column_name", "failures", "passed"]


def not_null_violations(df: DataFrame, layer: str, columns: list[str]) -> DataFrame:
    """One row per row and NULL column among ``columns``: (layer, column_name, incident_id, event_date).

    A single pass: each row lists the names of its NULL columns, which are
    exploded, so the layer is scanned once however many columns are checked.
    """
    failing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return (df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
            .select(F.lit(layer).alias("layer"), F.explode(failing).alias("column_name"), "incident_id",
                    "event_date"))


def not_null_violations_of_layers(rows: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """One row per row, layer and NULL column: (layer, column_name, incident_id, event_date).

    ``rows`` hold a struct for each layer, ``columns`` the layer's checked ones. A
    single pass: each row lists its violations, which are exploded, so the data is
    scanned once however many layers and columns are checked.
    """
    broken = [(F.col(f"{layer}.{c}").isNull(), F.struct(F.lit(layer).alias("layer"), F.lit(c).alias("column_name"),
                                                       f"{layer}.incident_id", f"{layer}.event_date"))
              for layer, names in columns.items() for c in names]
    found = F.explode(F.array(*[F.when(isnull, row) for isnull, row in broken])).alias("found")
    return rows.where(reduce(lambda a, b: a | b, [isnull for isnull, _ in broken])).select(found).where("found IS NOT NULL").select("found.*")


def accepted_value_violations(df: DataFrame, layer: str, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values`` with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(layer).alias("layer"), F.col("value").cast("int").alias("value"), "row_count"))


def duplicate_key_violations(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key combinations seen on more than one row (NULL keys group together), with their row counts."""
    keys = keys or KEY_PAIR
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def reused_ids(staged: DataFrame, key: str = "incident_id") -> DataFrame:
    """Every row whose non-NULL ``key`` occurs on more than one row, with ``id_rows``.

    Counts per id are aggregated (partially, on the map side) and joined back
    rather than computed by a window, so adaptive execution can split a hot id
    across tasks instead of sorting all its rows in one.
    """
    counts = (staged.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("id_rows")).where(F.col("id_rows") > 1))
    return staged.join(counts, key, "inner").select(*staged.columns, "id_rows")


def check_summary(rows: DataFrame, layer_checks: dict[str, dict]) -> DataFrame:
    """Failures of every declared check: one aggregation for all layers, plus one per unique check.

    ``rows`` hold a struct for each layer, whose own columns are checked.
    """
    aggs, found = [], []
    for layer, checks in layer_checks.items():
        for c in checks.get("not_null", []):
            found.append((layer, "not_null", c))
            aggs.append(F.count_if(F.col(f"{layer}.{c}").isNull()))
        for c, values in checks.get("accepted_values", {}).items():
            value = F.col(f"{layer}.{c}")
            found.append((layer, "accepted_values", c))
            aggs.append(F.count_distinct(F.when(value.isNotNull() & ~value.isin(values), value)))
    parts = []
    if aggs:
        stacked = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(SUMMARY_COLUMNS, row)], F.col(f"n{i}").cast("long").alias("failures"))
                            for i, row in enumerate(found)])
        parts.append(rows.agg(*[agg.alias(f"n{i}") for i, agg in enumerate(aggs)]).select(F.inline(stacked)))
    for layer, checks in layer_checks.items():
        for keys in checks.get("unique", []):
            groups = duplicate_key_violations(rows.select(*[F.col(f"{layer}.{k}") for k in keys]), keys).agg(F.count("*").alias("failures"))
            parts.append(groups.select(F.lit(layer).alias("layer"), F.lit("unique_combination").alias("check"),
                                       F.lit(", ".join(keys)).alias("column_name"), "failures"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0).select(*SUMMARY_COLUMNS)


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once (all columns equal, NULL equal to NULL) with ``copies``.

    Two passes keep the shuffle small: first only a 64-bit hash of every row
    is grouped, which finds the hashes seen twice or more (copies, plus rare
    collisions); then only rows with such a hash are grouped by their full
    content, which settles collisions exactly. Partial aggregation collapses
    a hot group of copies on the map side in both passes.
    """
    hashed = df.withColumn("_row_hash", F.xxhash64(*[_hash_input(df, c) for c in df.columns]))
    repeated = (hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("_row_hash"))
    return (hashed.join(repeated, "_row_hash", "left_semi").drop("_row_hash")
            .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _hash_input(df: DataFrame, name: str) -> F.Column:
    """A column as hashed for grouping: -0.0 as 0.0 and every NaN alike, as grouping treats them."""
    c = F.col(f"`{name}`")
    if df.schema[name].dataType.typeName() in ("double", "float"):
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0.0, F.lit(0.0)).otherwise(c)
    return c
