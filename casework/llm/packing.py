"""Packing of token pieces into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing, so the plan is
made on at most ``capacity`` counts, whatever the size of the corpus. For the
longest remaining length, the single, pair and triple sums of the available
lengths are looked up for one that fills its sequence exactly, and such a
pattern is used as often as its lengths last. Where no sum fits exactly, the
rest is filled by best fit. Pieces then take the places of their length in
turn.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.session import ensure_checkpoint_dir

CAPACITY = 1024


def _exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """One to three available lengths that sum to ``gap``, the longest first; () if there are none."""
    available = counts[:gap + 1] > 0
    if available[gap]:
        return (gap,)

    def pair(total: int) -> tuple[int, ...]:
        high = np.flatnonzero(available[total - total // 2:total] & available[total // 2:0:-1][-(total // 2):]) if total > 1 else ()
        for h in reversed(high):
            a = int(h) + total - total // 2
            if a != total - a or counts[a] > 1:
                return a, total - a
        return ()

    if found := pair(gap):
        return found
    sums = np.convolve(available, available)[:gap + 1] > 0
    for first in np.flatnonzero(available & sums[::-1])[::-1]:
        if found := pair(gap - int(first)):
            parts = (int(first), *found)
            if all(counts[x] >= n for x, n in Counter(parts).items()):
                return parts
    return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences use each.

    ``counts[n]`` is the number of pieces of length n; the last index is the
    capacity. Each pattern uses up at least one length, or leaves fewer of it
    than the pattern needs, so their number is bounded by the capacity.
    """
    counts, capacity = counts.copy(), len(counts) - 1
    plan = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            parts = (length,)
            if gap := capacity - length:
                fill = _exact_fill(counts, gap)
                while not fill and gap and (fits := np.flatnonzero(counts[1:gap + 1])).size:
                    best = int(fits[-1]) + 1
                    parts, gap = (*parts, best), gap - best
                    counts[best] -= 1
                    fill = _exact_fill(counts, gap) if gap else ()
                for part in parts[1:]:
                    counts[part] += 1
                parts += fill
            counts[length] += 1
            need = Counter(parts)
            times = min(int(counts[x]) // n for x, n in need.items())
            for x, n in need.items():
                counts[x] -= n * times
            plan.append((parts, times))
    return plan


def _cut_batches(batches: Iterator[pa.RecordBatch], capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    block, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    end = np.array([end_id], np.uint32)
    for batch in batches:
        rows: list[tuple] = []
        for row, data in enumerate(batch.column(1).to_pylist()):
            ids = np.concatenate([np.frombuffer(data or b"", np.uint32), end])
            start, stop = 0, len(ids) % capacity or capacity
            for piece in range(-(-len(ids) // capacity)):
                length = stop - start
                rows.append((row, piece, start, length, zlib.crc32(ids[start:stop]), seen[length]))
                seen[length] += 1
                start, stop = stop, stop + capacity
        row, piece, start, length, crc, place = zip(*rows) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array([block] * len(rows), pa.int32()), pa.array(place, pa.int64())],
            [batch.schema.names[0], "piece", "start", "length", "ids_crc32", "block", "place"])


def cut_pieces(encoded: DataFrame, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Close every encoded document with ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    ``encoded`` has the id column first and a column ids, as ``encode_texts``
    gives them. Only the first piece of a document may be shorter than the
    capacity. Columns: the id, piece, start, length, ids_crc32, and the piece's
    block and its place among the block's pieces of the same length.
    """
    key = encoded.schema[0]
    return encoded.select(key.name, "ids").mapInArrow(
        partial(_cut_batches, capacity=capacity, end_id=end_id),
        f"`{key.name}` {key.dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, block int, place long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence_id and an offset there, filling each sequence from 0 without gaps.

    ``pieces`` are those of ``cut_pieces``; they are written to the checkpoint
    folder first, since a piece's block and place must not change. No pieces
    give no rows.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length, capacity at most
        counts[row["length"]] = row["n"]
    slots, used, sequence = [], Counter(), 0
    for parts, times in plan_sequences(counts):
        offset = 0
        for length in parts:
            slots.append((length, used[length], used[length] + times, sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    slots = spark.createDataFrame(slots, "length long, first long, after long, shift long, offset long")
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "block"]).withColumn("rank", F.col("before") + F.col("place"))
    fits = ((ranked["length"] == slots["length"]) & (ranked["rank"] >= slots["first"]) & (ranked["rank"] < slots["after"]))
    return ranked.join(F.broadcast(slots), fits).select(  # a few slots per length, so bounded by the capacity
        *(ranked[c] for c in pieces.columns if c not in ("block", "place")),
        (ranked["rank"] + slots["shift"]).alias("sequence_id"), slots["offset"])
