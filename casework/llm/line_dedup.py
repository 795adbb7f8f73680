"""Removal of lines that other documents already hold.

Line hashes are range-partitioned together with document and position, so a
line that half the corpus holds is spread over many tasks, and each task streams
its sorted hashes and keeps only the first document of each. Where a hash runs
over the edge of a partition, the tasks' first documents are compared
afterwards: at most two entries a task. The result is a compressed bitmap of
kept lines per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import ensure_checkpoint_dir

#: Characters (code points) from which on a line counts as a duplicate at all.
MIN_CHARS = 10
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_DROPPED, _FIRST, _EDGE = 0, 1, 2


def _hash_batches(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Two 64-bit hashes for each line long enough, with its document and position."""
    for batch in batches:
        rows, numbers, digests = [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            for number, line in enumerate((text or "").encode("utf-8").lower().split(b"\n")):
                key = line.strip(WHITE_SPACE)
                if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8")) >= min_chars):
                    rows.append(row)
                    numbers.append(number)
                    digests.append(hashlib.blake2b(key, digest_size=16).digest())
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [pa.array(high), pa.array(low), batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())],
            ["high", "low", "doc", "line"])


def _stream_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each sorted line with the first document of its hash.

    Gives later documents' lines as dropped. The first hash of a partition may
    have begun in an earlier one, so the lines of its first document stay open,
    and the first documents of the partition's outermost hashes are told.
    """
    key, first, leading = None, None, True
    for batch in batches:
        high, low, doc = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        if not len(high):
            continue
        new[0] = (high[0], low[0]) != key
        starts = np.flatnonzero(new)
        firsts = np.concatenate([[doc[0] if first is None else first], doc[starts]])[np.cumsum(new)]
        state = np.where(doc != firsts, _DROPPED, -1)
        if leading:
            end = starts[1 if key is None else 0] if len(starts) > (key is None) else len(doc)
            state[:end][state[:end] == -1] = _FIRST
            if key is None:
                yield _edge(high[0], low[0], doc[0], batch)
            leading = end == len(doc)
        key, first = (high[-1], low[-1]), firsts[-1]
        told = np.flatnonzero(state >= 0)
        yield pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(told)) for c in batch.columns), pa.array(state[told], pa.int8())], [*batch.schema.names, "state"])
    if key is not None:
        yield _edge(*key, first, batch)


def _edge(high: int, low: int, doc: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    values = [high, low, doc, -1]
    return pa.RecordBatch.from_arrays([*(pa.array([v], t) for v, t in zip(values, batch.schema.types)), pa.array([_EDGE], pa.int8())],
                                      [*batch.schema.names, "state"])


def _pack_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column(1).to_pylist():
            keep = np.ones(max(lines) // 8 * 8 + 8, bool)  # whole bytes, so that no padding drops a line
            keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, batch.column(1).to_pylist()), pa.int64()), pa.array(maps, pa.binary())],
                                         [batch.schema.names[0], "n_dropped", "keep_bitmap"])


def line_keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """For each document that loses lines: ``id_col``, n_dropped and keep_bitmap.

    Lines end at line breaks and are compared without white space at their ends
    and with A-Z as a-z. A line of at least ``min_chars`` characters stays only
    in the document with the smallest id that holds it, there with all its
    repeats. ``keep_bitmap`` has a bit per line, compressed with zlib; lines
    beyond its end stay. Ids are whole numbers; rows without one neither lose
    lines nor take them from others, and rows that repeat an id count as one
    document. Null and empty texts lose nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = ["high", "low", "doc", "line"]
    lines = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
             .mapInArrow(partial(_hash_batches, min_chars=min_chars), "high long, low long, doc long, line int"))
    found = (lines.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_stream_first, "high long, low long, doc long, line int, state byte").checkpoint())
    edges = found.where(F.col("state") == _EDGE).groupBy("high", "low").agg(F.min("doc").alias("first"))
    open_lines = found.where(F.col("state") == _FIRST).join(edges, ["high", "low"]).where("doc > first")
    dropped = found.where(F.col("state") == _DROPPED).select("doc", "line").unionAll(open_lines.select("doc", "line"))
    return (dropped.groupBy("doc").agg(F.collect_set("line").alias("lines"))  # bounded by the lines of a document
            .mapInArrow(_pack_bitmap, "doc long, n_dropped long, keep_bitmap binary")
            .withColumnRenamed("doc", id_col))


def kept_lines(text: str | None, bitmap: bytes | None) -> list[str]:
    """The lines of a text that a bitmap keeps; all of them without a bitmap."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return [line for n, line in enumerate(lines) if n >= len(keep) or keep[n]]


def _keep_batches(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(at).to_pylist()
        kept = [text if bitmap is None else "\n".join(kept_lines(text, bitmap))
                for text, bitmap in zip(texts, batch.column(batch.num_columns - 1).to_pylist())]
        columns = [*batch.columns[:-1]]
        columns[at] = pa.array(kept, pa.string())
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with the lines of ``line_keep_bitmaps`` taken out of their texts; all rows and columns stay."""
    bitmaps = line_keep_bitmaps(docs, id_col, text_col, min_chars)
    marks = bitmaps.select(F.col(id_col).alias("__doc"), F.col("keep_bitmap").alias("__bitmap"))
    joined = docs.join(marks.hint("shuffle_hash"), docs[id_col].cast("long") == marks["__doc"], "left").drop("__doc")
    return joined.mapInArrow(partial(_keep_batches, at=docs.columns.index(text_col)), docs.schema)
