"""Exact BPE encoding of documents, with very long texts encoded in parallel.

A text of up to ``segment_chars`` characters is encoded where it lies. A longer
one is cut into segments that are spread over the cluster. Where the
tokenizer's own split has a boundary, segments are simply strung together.
Where a text has none for half a segment (a long run of letters, of digits or
of signs), it is halved regardless, and neighbouring halves are joined as a
tree: a window of tokens around the join is encoded again and grows until its
outermost tokens are those that either side had. From there on both sides are
as in the encoding of the whole, because a BPE encoding is right exactly if
every pair of neighbouring tokens is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.llm.byte_bpe import ByteBpe, load_bpe

#: Characters up to which a text is encoded in one piece.
SEGMENT_CHARS = 50_000
#: Tokens on either side of a join that are encoded again at first.
WINDOW_TOKENS = 8
#: Texts whose ids a task holds at once.
ENCODED_ROWS = 256

#: Behind the last letter or digit of a run, and between a sign and white space, the tokenizer always splits.
_BOUNDARY = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=[^\s\p{L}\p{N}])(?=[ \t\n\r])")


def segments(text: str, size: int, specials: dict[str, int]) -> Iterator[tuple[int, str]]:
    """Cut a text into (run, segment) pairs of at most about ``size`` characters.

    Segments of one run need joining; different runs only stringing together.
    Special tokens form runs of their own.
    """
    run = 0
    parts = regex.split("(" + "|".join(map(regex.escape, specials)) + ")", text) if specials else [text]
    for part in filter(None, parts):
        start = 0
        if part in specials:
            yield run, part
            run += 1
            continue
        while len(part) - start > size:
            cut = _BOUNDARY.search(part, start + size // 2)
            end = cut.start() if cut else len(part)
            for at in range(start, end, size):
                yield run, part[at:min(at + size, end)]
            run, start = run + 1, end
        if start < len(part):
            yield run, part[start:]
            run += 1


def join_encodings(bpe: ByteBpe, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of two neighbouring texts written as one, from the ids of each."""
    n = WINDOW_TOKENS
    while True:
        a, b = left[-n:], right[:n]
        try:
            window = bpe.encode(bpe.decode_bytes(np.concatenate([a, b])).decode())
        except UnicodeDecodeError:  # it starts or ends within a character
            n *= 2
            continue
        if (n >= len(left) or window[0] == a[0]) and (n >= len(right) or window[-1] == b[-1]):
            return np.concatenate([left[:-n], window, right[n:]])
        n *= 2


def join_tree(bpe: ByteBpe, parts: list[np.ndarray]) -> np.ndarray:
    """Join the encodings of neighbouring texts pairwise until one is left."""
    while len(parts) > 1:
        parts = [join_encodings(bpe, *parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


_IDS, _DIGESTS = "ids binary", "ids_sha256 string, decoded_sha256 string"


def _result(bpe: ByteBpe, encoded: list[np.ndarray], result: str) -> list[pa.Array]:
    """The ids as bytes, or digests of them and of the text decoded from them."""
    if result == _IDS:
        return [pa.array([i.tobytes() for i in encoded], pa.binary())]
    return [pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in encoded], pa.string()),
            pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in encoded], pa.string())]


def _names(result: str) -> list[str]:
    return [column.split()[0] for column in result.split(", ")]


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str, kept: int, result: str = _IDS) -> Iterator[pa.RecordBatch]:
    """Encode the last column and keep the first ``kept`` ones."""
    bpe = load_bpe(path)
    for batch in (whole.slice(at, ENCODED_ROWS) for whole in batches for at in range(0, whole.num_rows, ENCODED_ROWS)):
        ids = [bpe.encode(text or "") for text in batch.column(batch.num_columns - 1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:kept], pa.array(map(len, ids), pa.int64()), *_result(bpe, ids, result)],
            [*batch.schema.names[:kept], "n_tokens", *_names(result)])


def _segment_batches(batches: Iterator[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    specials, seen = load_bpe(path).specials, 0
    block = TaskContext.get().partitionId()
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            rows = [(run, segment) for run, segment in segments(text.as_py(), size, specials)]
            seen += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.as_py()] * len(rows), batch.schema.types[0]), pa.array([(block << 33) + seen] * len(rows), pa.int64()),
                 pa.array(range(len(rows)), pa.int32()), pa.array([r for r, _ in rows], pa.int32()), pa.array([s for _, s in rows])],
                ["key", "text_no", "segment", "run", "text"])


def _join_document(table: pa.Table, path: str, result: str) -> pa.Table:
    bpe = load_bpe(path)
    table = table.sort_by("segment")
    runs: dict[int, list[np.ndarray]] = {}
    for run, ids in zip(table["run"].to_pylist(), table["ids"].to_pylist()):
        runs.setdefault(run, []).append(np.frombuffer(ids, np.uint32))
    ids = np.concatenate([join_tree(bpe, parts) for parts in runs.values()])
    return pa.Table.from_arrays([table["key"].slice(0, 1), pa.array([len(ids)], pa.int64()), *_result(bpe, [ids], result)],
                                ["key", "n_tokens", *_names(result)])


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """The token ids of every text: columns ``id_col``, n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    has no ids. Every input row gives one row, repeated rows and null ids
    included; other columns are left out, whatever their names.
    """
    return _encode(docs, tokenizer_path, id_col, text_col, segment_chars, _IDS)


def round_trip_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                       segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """As ``encode_texts``, with digests of the ids and of the text decoded from them in place of the ids.

    Each text is encoded, decoded and digested at once, so that neither ids nor decoded texts leave the task.
    """
    return _encode(docs, tokenizer_path, id_col, text_col, segment_chars, _DIGESTS)


def _encode(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, segment_chars: int, result: str) -> DataFrame:
    docs = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key = docs.schema["key"].dataType
    encoded = f"key {key.simpleString()}, n_tokens long, {result}"
    parts = T.StructType([T.StructField("key", key), T.StructField("text_no", T.LongType()),
                          T.StructField("segment", T.IntegerType()), T.StructField("run", T.IntegerType())])
    is_long = F.coalesce(F.length("text"), F.lit(0)) > segment_chars
    short = docs.where(~is_long).mapInArrow(partial(_encode_batches, path=tokenizer_path, kept=1, result=result), encoded)
    spread = (docs.where(is_long)
              .mapInArrow(partial(_segment_batches, path=tokenizer_path, size=segment_chars),
                          T.StructType([*parts, T.StructField("text", T.StringType())]))
              .repartition("text_no", "segment")
              .mapInArrow(partial(_encode_batches, path=tokenizer_path, kept=4),
                          T.StructType([*parts, T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])))

    def join_document(table: pa.Table) -> pa.Table:
        return _join_document(table, tokenizer_path, result)

    joined = spread.groupBy("text_no").applyInArrow(join_document, encoded)
    return short.unionAll(joined).withColumnRenamed("key", id_col)


def _decode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    bpe = load_bpe(path)
    for batch in batches:
        texts = [bpe.decode(np.frombuffer(ids or b"", np.uint32)) for ids in batch.column(batch.num_columns - 1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Append the text of the last column's ids as column ``decoded``; null ids give an empty text."""
    return encoded.mapInArrow(partial(_decode_batches, path=tokenizer_path),
                              T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
