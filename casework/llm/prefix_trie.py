"""The trie of shared beginnings of conversations.

Every beginning of a conversation gets a digest. Most are found in one
conversation only, and a count-min sketch of all digests proves that for nearly
all of them: where it estimates one, there is one. Such a beginning's place in
the trie is known at once, so only beginnings that may be shared are shuffled and
grouped exactly. A sketch that is too small for its data proves less and shuffles
more, but changes no result.

A node belongs to the smallest conversation that holds it. The nodes that a
conversation owns are the end of its path, so sums over a node's subtree are sums
over its conversations, each giving what it owns from there on.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.session import join_path, new_run_folder

#: Rows of the sketch, each with its own hash.
SKETCH_ROWS = 3
#: Most cells in a row of the sketch: 6 MB in all, as one bit tells whether a cell counts more than one.
MAX_CELLS = 1 << 24
#: Cells that are merged as one.
BLOCK = 1 << 16

# Digests are polynomials of the turns' hashes modulo 2^64, one for each base.
_BASES = (0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B)
_MASK = (1 << 64) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _digest_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The beginnings of each conversation, from its turns in order; the empty one is told with the first turn."""
    names = ["conv_id", "depth", "high", "low", "parent_high", "parent_low", "chars", "last"]
    held = None

    def write(rows: list[list]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.bool_())], names)

    for batch in batches:
        done = []
        for conv, is_turn, high, low, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if held is None or held[0] != conv:
                if held:
                    done.append([*held, True])
                held = [conv, 0, 0, 0, None, None, 0]
            if is_turn:
                done.append([*held, False])
                digests = [_signed((before * base + now + 1) & _MASK) for before, now, base in zip(held[2:4], (high, low), _BASES)]
                held = [conv, held[1] + 1, *digests, *held[2:4], chars]
        if done:
            yield write(done)
    if held:
        yield write([[*held, True]])


def _cells(high: np.ndarray, low: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The cell of each digest in every row of the sketch; rows lie one behind the other."""
    high, low = high.view(np.uint64), low.view(np.uint64)
    for row in range(SKETCH_ROWS):
        mixed = (high + np.uint64(2 * row + 1) * low) * np.uint64(_BASES[0])
        yield (mixed >> np.uint64(32)).astype(np.int64) % width + row * width


def _count_cells(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Count one task's digests, each cell up to two."""
    counts = np.zeros(SKETCH_ROWS * width, np.uint8)
    for batch in batches:
        for cells in _cells(batch.column(0).to_numpy(), batch.column(1).to_numpy(), width):
            found, number = np.unique(cells, return_counts=True)
            counts[found] = np.minimum(counts[found] + np.minimum(number, 2), 2)
    blocks = [(n, zlib.compress(block.tobytes(), 1)) for n, block in enumerate(counts.reshape(-1, min(BLOCK, width))) if block.any()]
    if blocks:
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in blocks], pa.int64()), pa.array([b for _, b in blocks], pa.binary())],
                                         ["block", "counts"])


def _merge_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each block and tell which cells count more than one."""
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = np.frombuffer(zlib.decompress(packed), np.uint8)
            merged[number] = np.minimum(merged[number] + counts, 2) if number in merged else counts
    if merged:
        yield pa.RecordBatch.from_arrays([pa.array(merged, pa.int64()), pa.array([np.packbits(c > 1).tobytes() for c in merged.values()])],
                                         ["block", "counts"])


def _screen(batches: Iterator[pa.RecordBatch], sketch: Broadcast, width: int) -> Iterator[pa.RecordBatch]:
    """Tell which beginnings, and which of their parents, are proven to be in one conversation only."""
    crowded = np.frombuffer(sketch.value, np.uint8)
    for batch in batches:
        depth = batch.column(1).to_numpy()
        alone = []
        for at, top in ((2, 0), (4, 1)):
            high, low = (batch.column(i).fill_null(0).to_numpy() for i in (at, at + 1))
            shared = np.ones(len(depth), bool)
            for cells in _cells(high, low, width):
                shared &= (crowded[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0
            alone.append(pa.array(~shared & (depth > top)))
        yield pa.RecordBatch.from_arrays([*batch.columns, *alone], [*batch.schema.names, "alone", "parent_alone"])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the conversations that end at each node, from rows in order of node and conversation."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if (high, low) == node:
                digest.update(b",%d" % conv)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (high, low), hashlib.sha256(b"%d" % conv)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["high", "low", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], ["high", "low", "ends_sha256"])


def _sketch(prefixes: DataFrame) -> tuple[Broadcast, int]:
    """One bit for each cell of a count-min sketch of all digests: whether it counts more than one."""
    wanted = 2 * prefixes.count()
    width = min(MAX_CELLS, max(1 << 10, 1 << wanted.bit_length()))
    blocks = (prefixes.where("depth > 0").select("high", "low")
              .mapInArrow(partial(_count_cells, width=width), "block long, counts binary")
              .repartition("block").mapInArrow(_merge_cells, "block long, counts binary").collect())
    size = min(BLOCK, width) // 8
    bits = bytearray(SKETCH_ROWS * width // 8)
    for number, packed in blocks:
        bits[number * size:(number + 1) * size] = packed
    return prefixes.sparkSession.sparkContext.broadcast(bytes(bits)), width


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one down.

    ``turns`` has columns conv_id, turn, role and text; others are left out. A
    conversation's turns are taken by turn, nulls first, ties by role and text;
    null roles and texts are empty. ``conversations`` adds the conv_id of
    conversations that may have no turns. Conversation ids are whole numbers; turns
    without one are left out. No conversations give no rows.

    Columns: conv_id (the smallest conversation that begins so), depth (turns),
    parent_conv_id (the parent node's conv_id, null at the root), n_convs,
    n_children, n_leaves, saved_tokens (characters that need no second pass when
    each beginning in the subtree is processed once) and ends_sha256 (a digest of
    the ids of the conversations that end here, in ascending order).
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.left(text, F.lit(40)).alias("start"), F.xxhash64(F.lit(1), role, text).alias("high"), F.xxhash64(F.lit(2), role, text).alias("low"),
        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema[2:]]
        rows = rows.unionAll(conversations.select(F.col("conv_id").cast("long"), F.lit(False), *nothing))
    folder = new_run_folder(spark, "prefix_trie")
    (rows.where("conv_id IS NOT NULL").repartition("conv_id")
     .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "start", "high", "low").select("conv_id", "is_turn", "high", "low", "chars")
     .mapInArrow(_digest_prefixes, "conv_id long, depth long, high long, low long, parent_high long, parent_low long, chars long, last boolean")
     .write.parquet(join_path(folder, "prefixes")))
    prefixes = spark.read.parquet(join_path(folder, "prefixes"))
    sketch, width = _sketch(prefixes)
    (prefixes.mapInArrow(partial(_screen, sketch=sketch, width=width), f"{_ddl(prefixes)}, alone boolean, parent_alone boolean")
     .write.parquet(join_path(folder, "screened")))
    screened = spark.read.parquet(join_path(folder, "screened"))
    sketch.unpersist()

    own_end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(hashlib.sha256().hexdigest()))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = screened.where("alone AND parent_alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_tokens"), own_end.alias("ends_sha256"))

    shared, node = screened.where("NOT alone"), ["high", "low"]
    groups = shared.groupBy(node).agg(F.count("*").alias("n"), F.min("conv_id").alias("owner"), F.min("last").alias("childless"))
    known = (shared.join(groups, node)
             .unionByName(screened.where("alone AND NOT parent_alone").select("*", one.alias("n"), F.col("conv_id").alias("owner"),
                                                                             F.col("last").alias("childless"))))
    path = Window.partitionBy("conv_id").orderBy("depth")
    whole, before = Window.partitionBy("conv_id"), path.rowsBetween(Window.unboundedPreceding, -1)
    owned = F.col("owner") == F.col("conv_id")
    saved = F.when(owned, (F.col("n") - 1) * F.col("chars")).otherwise(0)
    placed = known.select(
        "conv_id", "depth", *node, "last", "n",
        F.when(F.col("parent_alone"), F.col("conv_id")).otherwise(F.lag("owner").over(path)).alias("parent"),
        F.when(F.col("n") == 1, ~F.col("last")).otherwise(F.coalesce(F.lead(owned).over(path), F.lit(False))).cast("long").alias("child"),
        F.max((F.col("n") == 1) | (F.col("last") & F.col("childless") & owned)).over(whole).cast("long").alias("leaf"),
        (F.sum(saved).over(whole) - F.coalesce(F.sum(saved).over(before), zero)).alias("saved"))
    nodes = placed.groupBy(node).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.min("last").alias("last"))
    ends = (shared.where("last").select(*node, "conv_id").repartition(*node).sortWithinPartitions(*node, "conv_id")
            .mapInArrow(_digest_ends, "high long, low long, ends_sha256 string"))
    nodes = nodes.join(ends, node, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", own_end))
    return nodes.select(tails.columns).unionAll(tails)


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
