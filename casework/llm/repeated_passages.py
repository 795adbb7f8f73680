"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if a string of ``LENGTH`` bytes around it also starts anywhere else,
in the same document or another. Whether a string repeats is found through a
family of sparse suffix arrays: of all suffixes only those are kept that start
at an anchor, a place chosen by content so that every string of ``LENGTH`` bytes
holds one, and equal strings hold it at the same place. An array is a stored
table of suffix positions, sorted by a hash of the suffix's first ``ANCHOR``
bytes. Documents arrive in batches. A new batch gets an array of its own, which
is merge-scanned with all earlier ones, and two arrays of equal size are merged
into one of twice the size, so that n batches leave at most log n arrays.

An anchor that repeats is only a candidate. All strings around one anchor form a
segment; equal segments repeat as a whole. Where the same anchor has different
surroundings, its segments are compared in groups of neighbouring strings, and
where only the core of a group repeats, string by string. Strings are compared by
64-bit hashes throughout.

No task sees all copies of a common string: whatever repeats within one Arrow
batch is settled there, and a batch passes on at most two rows for each anchor.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import join_path, new_run_folder, session_conf

#: Bytes of a string that may occur only once.
LENGTH = 200
#: Bytes at an anchor that decide whether two suffixes may match.
ANCHOR = 50
#: Neighbouring strings that are compared as one where segments differ.
GROUP = 10
#: Parts in which the documents are added to the index.
BATCHES = 4

#: Bytes of a text whose strings are hashed at once.
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

_OPEN, _SURE, _COMPARE = 0, 1, 2
_ROWS = "key long, sub long, doc long, at long, state byte"
_NAMES = ["key", "sub", "doc", "at", "state"]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.full(_BLOCK + LENGTH, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


class _Block:
    """Hashes of the strings that start within one block of a text."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the strings from each ``start`` to the ``end`` beside it."""
        found = (self.sums[end] - self.sums[start]) * self.inverse[:len(self.sums)][start]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(32))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of each string of LENGTH bytes: the least hash of ANCHOR bytes in it, the first of equal ones.

        Gives the hash for each string, and the strings that have another anchor than the one before.
        """
        single = self.hashes(slice(0, len(self.sums) - ANCHOR), slice(ANCHOR, None))
        least, width, size = single, LENGTH - ANCHOR + 1, 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        rest = width - size
        least = np.minimum(least[:len(least) - rest], least[rest:])
        left = single[:len(least) - 1] == least[:-1]  # the next string begins behind this one's anchor
        return least, np.flatnonzero(np.concatenate([[True], left | (least[1:] != least[:-1])]))


def _blocks(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping blocks of a text, so that every string starts in exactly one."""
    for start in range(0, len(data) - LENGTH + 1, _BLOCK):
        yield start, data[start:start + _BLOCK + LENGTH - 1]


# A place is one number: 16 bits that tell texts of a repeated document id apart,
# 39 bits for the first string's start and 8 for the number of strings less one.
def _places(text: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return ((zlib.crc32(text) & 0x7FFF) << 47) | (starts.astype(np.int64) << 8) | (counts - 1)


def _read_places(text: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and counts of the places that belong to this text, in order and once each."""
    mine = np.unique(places[places >> 47 == (zlib.crc32(text) & 0x7FFF)])
    return (mine >> 8) & ((1 << 39) - 1), (mine & 0xFF) + 1


def _anchors(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Each anchor of a text: its hash and the place of the strings that hold it."""
    for offset, data in _blocks(np.frombuffer(text, np.uint8)):
        least, starts = _Block(data).anchors()
        counts = np.diff(np.append(starts, len(least)))
        yield least[starts], np.zeros(len(starts), np.uint64), _places(text, starts + offset, counts)


def _segments(text: bytes, places: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash and segment hash of each given place."""
    starts, counts = _read_places(text, places)
    for offset, data in _blocks(np.frombuffer(text, np.uint8)):
        here = (starts >= offset) & (starts < offset + _BLOCK)
        if here.any():
            block, first, number = _Block(data), starts[here] - offset, counts[here]
            anchors = first[:, None] + np.arange(LENGTH - ANCHOR + 1)
            yield (block.hashes(anchors, anchors + ANCHOR).min(axis=1), block.hashes(first, first + number - 1 + LENGTH),
                   _places(text, first + offset, number))


def _groups(text: bytes, places: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The strings of the given places in groups by their distance from the anchor.

    Gives a hash of the bytes that all strings of a whole group share, which is the
    same wherever any of them repeats, and a hash of all bytes of the strings at hand.
    """
    starts, counts = _read_places(text, places)
    for offset, data in _blocks(np.frombuffer(text, np.uint8)):
        here = (starts >= offset) & (starts < offset + _BLOCK)
        if here.any():
            block, first, number = _Block(data), starts[here] - offset, counts[here]
            anchors = first[:, None] + np.arange(LENGTH - ANCHOR + 1)
            far = block.hashes(anchors, anchors + ANCHOR).argmin(axis=1)  # distance of the first string
            near = far - number + 1
            groups = far // GROUP - near // GROUP + 1
            row = np.repeat(np.arange(len(first)), groups)
            base = GROUP * (far[row] // GROUP - np.arange(len(row)) + np.repeat(np.cumsum(groups) - groups, groups))
            anchor, high, low = (first + far)[row], np.minimum(far[row], base + GROUP - 1), np.maximum(near[row], base)
            core = block.hashes(anchor - base, anchor - base - GROUP + 1 + LENGTH)
            yield core, block.hashes(anchor - high, anchor - low + LENGTH), _places(text, anchor - high + offset, high - low + 1)


def _strings(text: bytes, places: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash of every single string of the given places."""
    starts, counts = _read_places(text, places)
    for offset, data in _blocks(np.frombuffer(text, np.uint8)):
        here = (starts >= offset) & (starts < offset + _BLOCK)
        if here.any():
            number = counts[here]
            each = np.repeat(starts[here] - offset - np.cumsum(number) + number, number) + np.arange(number.sum())
            yield _Block(data).hashes(each, each + LENGTH), np.zeros(len(each), np.uint64), _places(text, each + offset, np.ones_like(each))


def _compare(key: np.ndarray, sub: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Judge rows sorted by key and sub.

    Gives which rows share both with a neighbour, which one row of each sub must
    be compared in detail as its key has other subs, and which rows are among the
    first of the first two subs of their key.
    """
    same_key = np.concatenate([[False], key[1:] == key[:-1], [False]])
    same = same_key & np.concatenate([[False], sub[1:] == sub[:-1], [False]])
    turn = same_key & ~same  # the key goes on with another sub
    at = np.arange(len(key))
    key_start = np.maximum.accumulate(np.where(same_key[:-1], 0, at))
    turns = np.cumsum(turn[:-1])
    turns -= turns[key_start]
    return same[:-1] | same[1:], turn[:-1] | (turn[1:] & (turns == 0)), ~same[:-1] & (turns < 2)


def _rows(key, sub, doc, at, state) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(sub.view(np.int64)), pa.array(doc), pa.array(at),
                                       pa.array(state.astype(np.int8))], _NAMES)


def _describe(find: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Describe the texts of a batch by ``find`` and settle what repeats within the batch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            places = batch.column(2) if batch.num_columns > 2 else [None] * batch.num_rows
            for doc, text, at in zip(batch.column(0).to_numpy(), batch.column(1), places):
                if at is not None and not at.is_valid:
                    continue
                text = (text.as_py() or "").encode()
                found = find(text) if at is None else find(text, at.values.to_numpy())
                parts += [(*part, np.full(len(part[0]), doc)) for part in found]
            if not parts:
                continue
            key, sub, at, doc = (np.concatenate(column) for column in zip(*parts))
            order = np.lexsort((sub, key))
            key, sub, at, doc = key[order], sub[order], at[order], doc[order]
            sure, compare, first = _compare(key, sub)
            yield _rows(key[first], sub[first], doc[first], at[first], np.zeros(first.sum()))
            for settled, state in ((sure, _SURE), (compare, _COMPARE)):
                spread = (at[settled] * 0x9E3779B1 + doc[settled]).view(np.uint64)
                yield _rows(spread, sub[settled], doc[settled], at[settled], np.full(settled.sum(), state))
    return describe


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the open rows of a partition sorted by key and sub; settled ones pass."""
    held, before = None, None
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(5)]
        done = columns[4] != _OPEN
        if done.any():
            yield batch.filter(pa.array(done))
        columns = [c[~done] for c in columns]
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held, columns)]
        if not len(columns[0]):
            continue
        # The last two rows wait for the next batch: the first of them tells what lies before the second.
        yield from _told(columns, before, len(columns[0]) - 1)
        held = [c[-1:] for c in columns]
        before = [c[-2:-1] for c in columns] if len(columns[0]) > 1 else before
    if held is not None:
        yield from _told(held, before, 1)


def _told(columns: list[np.ndarray], before: list[np.ndarray] | None, count: int) -> Iterator[pa.RecordBatch]:
    """The first ``count`` rows that are settled, judged together with the row before them."""
    skip = 0 if before is None else len(before[0])
    key, sub = (np.concatenate([before[i], columns[i]]) if skip else columns[i] for i in (0, 1))
    sure, compare, _ = _compare(key, sub)
    for settled, state in ((sure, _SURE), (compare, _COMPARE)):
        at = np.flatnonzero(settled[skip:skip + count])
        if len(at):
            yield _rows(*(columns[i][at] for i in range(4)), np.full(len(at), state))


def _merge_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of all suffixes that a new one matches, from rows sorted by key, new ones first."""
    held = None
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held, columns)]
        if len(columns[0]):
            waiting = 0 if held is None else len(held[0]) - 1  # a row told before, which starts the group at hand
            matched, old = _matched(*columns[:2])
            yield _place_rows(columns, np.flatnonzero(matched[waiting:-1]) + waiting)
            held = [c[-2:].copy() for c in columns]
            held[1][:] = old[-2:]
    if held is not None:
        yield _place_rows(held, np.flatnonzero(_matched(*held[:2])[0][-1:]) + len(held[0]) - 1)


def _matched(key: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows share their key with another in a group that begins with a new one, and whether the group's first is old."""
    same = np.concatenate([[False], key[1:] == key[:-1], [False]])
    first_old = old[np.maximum.accumulate(np.where(same[:-1], 0, np.arange(len(key))))]
    return (same[:-1] | same[1:]) & ~first_old, first_old


def _place_rows(columns: list[np.ndarray], rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[2][rows]), pa.array(columns[3][rows])], ["doc", "at"])


def _repeated_anchors(docs: DataFrame, batches: int) -> DataFrame:
    """Places (doc, at) of all anchors that occur more than once, found batch by batch."""
    spark, run = docs.sparkSession, f"anchors_{uuid.uuid4().hex[:12]}"
    folder, buckets = new_run_folder(spark, "repeated_passages"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(rows: DataFrame, name: str) -> DataFrame:
        (rows.write.bucketBy(buckets, "key").sortBy("key").option("path", join_path(folder, name)).saveAsTable(f"{run}_{name}"))
        names.append(f"{run}_{name}")
        return spark.table(names[-1])

    names: list[str] = []
    levels: list[tuple[int, DataFrame]] = []
    found = []
    for number in range(batches):
        batch = docs.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == number)
        array = store(batch.select("doc", "text").mapInArrow(_describe(_anchors), _ROWS).select("key", "doc", "at", "state")
                      .repartition(buckets, "key"), f"batch{number}")
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, left), (_, right) = levels.pop(), levels.pop()
            levels.append((2 * size, store(left.unionAll(right).repartition(buckets, "key"), f"merged{number}_{size}")))
        suffixes = array.where(F.col("state") == _OPEN).select("key", "doc", "at")
        family = suffixes.withColumn("old", F.lit(False))
        for _, level in levels:
            family = family.unionAll(level.withColumn("old", F.lit(True)))
        matched = (family.select("key", "old", "doc", "at").repartition(buckets, "key").sortWithinPartitions("key", "old")
                   .mapInArrow(_merge_scan, "doc long, at long"))
        path = join_path(folder, f"found{number}")
        matched.unionAll(array.where(F.col("state") == _SURE).select("doc", "at")).write.parquet(path)
        found.append(path)
        levels.append((1, suffixes))
    for name in names:  # the catalogue forgets the arrays; their files stay with the run
        spark.sql(f"DROP TABLE {name}")
    return spark.read.parquet(*found)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the given places out of each text."""
    for batch in batches:
        rows = []
        for text, at in zip(batch.column(1), batch.column(2)):
            text = (text.as_py() or "").encode()
            starts, counts = _read_places(text, at.values.to_numpy()) if at.is_valid else (np.zeros(0, np.int64),) * 2
            edges = np.zeros(len(text) + 1, np.int32)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + counts - 1 + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            rows.append((len(text), [{"start": int(a), "end": int(b)} for a, b in spans], kept))
        n_bytes, spans, kept = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(3), pa.array(n_bytes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """Each document without the bytes of strings that occur elsewhere.

    Columns: ``id_col``, n_bytes (of the text in UTF-8), removed (start and end of
    each removed run, in bytes) and kept (the remaining bytes; a cut may fall into
    a character). Every input row gives one row; other columns are left out,
    whatever their names. Strings are judged on the input, and all of their
    occurrences go, so a repeated row loses all text of at least LENGTH bytes.
    Null texts are empty; texts shorter than LENGTH bytes and an empty table lose
    nothing. Ids are whole numbers and may be null or repeat. Very long texts are
    hashed in blocks.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"), F.col(text_col).alias("text"),
                       F.col(id_col).alias("id"))

    def with_places(places: DataFrame, how: str) -> DataFrame:
        listed = places.groupBy("doc").agg(F.collect_list("at").alias("places"))  # bounded by the length of a document
        return docs.join(listed.hint("shuffle_hash"), "doc", how).select("doc", "text", "places", "id")

    def compared(places: DataFrame, find: Callable) -> DataFrame:
        rows = with_places(places, "inner").mapInArrow(_describe(find), _ROWS)
        return rows.repartition("key").sortWithinPartitions("key", "sub").mapInArrow(_settle, _ROWS)

    # The tables of the index are read by bucket, so that scanning and merging them needs no shuffle.
    with session_conf(docs.sparkSession, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}):
        anchors = _repeated_anchors(docs, batches)
    segments = compared(anchors, _segments)
    groups = compared(segments.where(F.col("state") == _COMPARE), _groups)
    strings = compared(groups.where(F.col("state") == _COMPARE), _strings)
    repeated = segments.unionAll(groups).unionAll(strings).where(F.col("state") == _SURE)
    return with_places(repeated, "left").mapInArrow(
        _cut, f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    ).withColumnRenamed("id", id_col)
