"""Exact top-k search of documents by BM25 with block-max pruning.

Documents with similar frequent words are put into one block, an inverted index
that knows the largest weight of every term. For a query, the sum of a block's
largest weights bounds the scores of its documents, so a block whose bound stays
below the k-th best score so far is left out, such as one in another language.
Within a block all remaining queries are scored together: terms that many of its
documents contain as a matrix product, the others from their posting lists. Single
precision finds the documents that may be among the best; their scores are then
computed exactly. Document frequencies and the mean length are those of the whole
corpus, so the blocks' results merge exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import ensure_checkpoint_dir, session_conf

K1, B = 1.2, 0.75
#: Documents that are sorted by their words at once, and the most that a block takes.
SHARD_DOCS, BLOCK_DOCS = 16_384, 4_096
#: Groups of similar documents that are looked for among ``SHARD_DOCS``.
GROUPS = 6
#: Queries that a task answers together, and the most terms that these have.
QUERY_BLOCK, QUERY_TERMS = 2_000, 800_000
#: A term is scored by the matrix product if more than this share of a block's documents contain it.
DENSE_SHARE, MOST_DENSE = 0.05, 2_048
#: Relative error that single precision never reaches.
_MARGIN = 1e-4

_PARTS = [("terms", np.uint64), ("df", np.int32), ("docs", np.uint16), ("tf", np.int32), ("lengths", np.int32), ("ids", np.int64)]
_QUERY_PARTS = [("query_ids", np.int64), ("texts", np.int64), ("sizes", np.int32), ("asked", np.uint64), ("weights", np.float64)]


def text_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's distinct words, A-Z taken as a-z, and how often each occurs."""
    words = (text or "").encode("utf-8").lower().split()
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), return_counts=True)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every stretch, strung together."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _packed(arrays: list, parts: list) -> pa.RecordBatch:
    """One row with every array as bytes."""
    return pa.RecordBatch.from_arrays([pa.array([np.asarray(a, kind).tobytes()], pa.binary()) for a, (_, kind) in zip(arrays, parts)],
                                      [name for name, _ in parts])


def _unpacked(batch: pa.RecordBatch, row: int, parts: list) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in parts}


def similar_groups(found: list[np.ndarray], groups: int, words: int = 256) -> np.ndarray:
    """A group for each document, given its distinct terms: k-means on which of the most frequent terms it has."""
    docs, terms = np.repeat(np.arange(len(found)), [len(t) for t in found]), np.concatenate(found)
    distinct, at, df = np.unique(terms, return_inverse=True, return_counts=True)
    column = np.full(len(distinct), -1)
    frequent = np.argsort(-df, kind="stable")[:words]
    column[frequent] = np.arange(len(frequent))
    has = column[at] >= 0
    points = np.zeros((len(found), words), np.float32)
    points[docs[has], column[at[has]]] = 1
    filled = points.sum(axis=1)
    points /= np.sqrt(np.maximum(filled, 1))[:, None]
    # Start from documents that are as unlike each other as possible, short ones aside.
    usual = points[filled >= np.median(filled)]
    centres, nearest = usual[:1], usual @ usual[0]
    for _ in range(groups - 1):
        centres = np.vstack([centres, usual[np.argmin(nearest)]])
        nearest = np.maximum(nearest, usual @ centres[-1])
    for _ in range(5):
        group = np.argmax(points @ centres.T, axis=1)
        sums = np.stack([points[group == g].sum(axis=0) for g in range(groups)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    return group


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of similar documents: its arrays as bytes."""
    ids, found = [], []

    def block(chosen: np.ndarray) -> pa.RecordBatch:
        terms = np.concatenate([found[i][0] for i in chosen])
        docs = np.repeat(np.arange(len(chosen)), [len(found[i][0]) for i in chosen])
        order = np.argsort(terms, kind="stable")
        distinct, df = np.unique(terms, return_counts=True)
        return _packed([distinct, df, docs[order], np.concatenate([found[i][1] for i in chosen])[order],
                        [found[i][1].sum() for i in chosen], [ids[i] for i in chosen]], _PARTS)

    def blocks() -> Iterator[pa.RecordBatch]:
        group = similar_groups([t for t, _ in found], GROUPS)
        for g in range(GROUPS):
            members = np.flatnonzero(group == g)
            for start in range(0, len(members), BLOCK_DOCS):
                yield block(members[start:start + BLOCK_DOCS])

    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            found.append(text_terms(text.as_py()))
            if len(ids) == SHARD_DOCS:
                yield from blocks()
                ids, found = [], []
    if ids:
        yield from blocks()


class Queries:
    """A block of queries with the best documents found for each so far."""

    def __init__(self, parts: dict[str, np.ndarray], k: int) -> None:
        self.ids, self.texts, self.weights, self.k = parts["query_ids"], parts["texts"], parts["weights"], k
        self.query = np.repeat(np.arange(len(self.ids)), parts["sizes"])
        self.distinct, self.term = np.unique(parts["asked"], return_inverse=True)
        self.best = [(np.empty(0, np.int64), np.empty(0))] * len(self.ids)
        self.least = np.zeros(len(self.ids))  # the k-th best score, once there are k

    def offer(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.best[query][0], ids), np.append(self.best[query][1], scores)
        order = np.lexsort((ids, -scores))[:self.k]
        self.best[query] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


class Block:
    """The inverted index of similar documents, ready for queries."""

    def __init__(self, parts: dict[str, np.ndarray], mean_length: float) -> None:
        self.terms, self.ids, self.df = parts["terms"], parts["ids"], parts["df"].astype(np.int64)
        tf, length = parts["tf"], K1 * (1 - B + B * parts["lengths"] / max(mean_length, 1e-9))
        self.docs = parts["docs"].astype(np.int64)
        self.weight = tf * (K1 + 1) / (tf + length[self.docs])
        self.first = np.cumsum(self.df) - self.df
        self.largest = np.maximum.reduceat(self.weight, self.first) if len(self.terms) else self.weight
        # The same postings by document, for exact scores.
        order = np.argsort(parts["docs"], kind="stable")
        self.doc_terms, self.doc_weight = np.repeat(np.arange(len(self.terms)), self.df)[order], self.weight[order]
        self.doc_ends = np.append(0, np.cumsum(np.bincount(self.docs, minlength=len(self.ids))))
        dense = np.argsort(-self.df, kind="stable")[:MOST_DENSE]
        dense = dense[self.df[dense] > max(DENSE_SHARE * len(self.ids), 8)]
        self.column = np.full(len(self.terms), -1)
        self.column[dense] = np.arange(len(dense))
        at = _gather(self.first[dense], self.df[dense])
        self.matrix = np.zeros((len(dense), -(-len(self.ids) // 16) * 16), np.float32)
        self.matrix[np.repeat(np.arange(len(dense)), self.df[dense]), self.docs[at]] = self.weight[at]

    def answer(self, queries: Queries, rows: int = 256) -> None:
        """Offer each query the documents that may be among its best."""
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, queries.distinct), len(self.terms) - 1)
        at[self.terms[at] != queries.distinct] = -1
        term = at[queries.term]
        known = term >= 0
        query, term, weight = queries.query[known], term[known], queries.weights[known]
        bound = np.bincount(query, self.largest[term] * weight, len(queries.ids))
        alive = (bound > 0) & (bound >= queries.least * (1 - 1e-9))
        place = np.cumsum(alive) - 1
        wanted = np.flatnonzero(alive)
        kept = alive[query]
        query, term, weight = place[query[kept]], term[kept], weight[kept]
        ends = np.searchsorted(query, np.arange(len(wanted) + 1))
        lookup = np.zeros(len(self.terms))
        for start in range(0, len(wanted), rows):
            chunk = wanted[start:start + rows]
            scores = self._scores(query, term, weight, ends, start, len(chunk))
            self._offer_best(queries, chunk, scores, term, weight, ends[start:start + len(chunk) + 1], lookup)

    def _scores(self, query, term, weight, ends, start: int, count: int, rows: int = 32) -> np.ndarray:
        """Scores of all documents for ``count`` queries, in single precision."""
        part = slice(ends[start], ends[start + count])
        column = self.column[term[part]]
        dense = column >= 0
        asked = np.zeros((count, len(self.matrix)), np.float32)
        asked[query[part][dense] - start, column[dense]] = weight[part][dense]
        scores = asked @ self.matrix
        width = scores.shape[1]
        for low in range(0, count, rows):
            high = min(low + rows, count)
            part = slice(ends[start + low], ends[start + high])
            rare = self.column[term[part]] < 0
            t, size = term[part][rare], self.df[term[part][rare]]
            postings = _gather(self.first[t], size)
            cell = np.repeat((query[part][rare] - start - low) * width, size) + self.docs[postings]
            scores[low:high] += np.bincount(cell, self.weight[postings] * np.repeat(weight[part][rare], size), (high - low) * width).reshape(-1, width)
        return scores

    def _offer_best(self, queries: Queries, chunk, scores, term, weight, ends, lookup) -> None:
        k, least = queries.k, queries.least[chunk]
        strips = scores.reshape(len(chunk), 16, -1).max(axis=1)
        if strips.shape[1] >= k:  # k strips have a document this good
            least = np.maximum(least, np.partition(strips, -k, axis=1)[:, -k])
        row, doc = np.nonzero(scores >= np.maximum(least * (1 - _MARGIN), 1e-30).astype(np.float32)[:, None])
        stops = np.searchsorted(row, np.arange(len(chunk) + 1))
        for n in np.flatnonzero(np.diff(stops)):
            docs, own = doc[stops[n]:stops[n + 1]], slice(ends[n], ends[n + 1])
            lookup[term[own]] = weight[own]
            stretches = [slice(self.doc_ends[d], self.doc_ends[d + 1]) for d in docs]
            exact = np.array([(lookup[self.doc_terms[part]] * self.doc_weight[part]).sum() for part in stretches])
            lookup[term[own]] = 0
            queries.offer(chunk[n], self.ids[docs], exact)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each distinct word of a query."""
    for batch in batches:
        for key, name, text in zip(*batch.columns):
            terms, counts = text_terms(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), key.as_py(), np.int64)), pa.array(np.full(len(terms), name.as_py(), np.int64)),
                                              pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))], ["query_id", "text", "term", "n"])


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of queries: its arrays as bytes."""
    ids, texts, terms, weights = [], [], [], []

    def block() -> pa.RecordBatch:
        return _packed([ids, texts, list(map(len, terms)), np.concatenate(terms), np.concatenate(weights)], _QUERY_PARTS)

    for batch in batches:
        for key, text, asked in zip(*batch.columns):
            ids.append(key.as_py())
            texts.append(text.as_py())
            terms.append(asked.values.field("term").to_numpy().view(np.uint64))
            weights.append(asked.values.field("weight").to_numpy())
            if len(ids) == QUERY_BLOCK or sum(map(len, terms)) > QUERY_TERMS:
                yield block()
                ids, texts, terms, weights = [], [], [], []
    if ids:
        yield block()


def map_large_rows(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for rows of many megabytes: a task holds one at a time, not a batch of thousands. The result is stored at once."""
    with session_conf(df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        return df.mapInArrow(function, schema).checkpoint()


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k documents with the highest BM25 scores for each query.

    Both tables have ``id_col`` (a whole number) and ``text_col``; a query is its
    whole text, repeated words counting each time. Columns: query_id, rank (from
    1), ``id_col`` and score. Equal scores rank by id. Queries without a word in
    common with any document give no rows; null and empty texts match nothing,
    rows without an id are left out, and repeated documents each take a rank. A
    repeated query is answered once; an id with several texts has an answer for each.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    index = clean(docs).mapInArrow(_build_blocks, ", ".join(f"{name} binary" for name, _ in _PARTS)).checkpoint()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(map(len, found), pa.int64()), pa.array([int(x.sum()) for x in found], pa.int64())], ["n", "words"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                parts = _unpacked(batch, row, _PARTS[:2])
                yield pa.RecordBatch.from_arrays([pa.array(parts["terms"].view(np.int64)), pa.array(parts["df"].astype(np.int64))], ["term", "df"])

    total = index.select("lengths").mapInArrow(lengths, "n long, words long").agg(F.sum("n"), F.sum("words")).first()
    count, mean_length = total[0] or 0, (total[1] or 0) / max(total[0] or 0, 1)
    df = index.select("terms", "df").mapInArrow(frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.log1p((count - F.col("df") + 0.5) / (F.col("df") + 0.5)) * F.col("n")
    # Full blocks of queries, so that each block of the index is made ready as seldom as possible.
    parts = -(-max(clean(queries).select("id").count(), 1) // QUERY_BLOCK)
    asked = (clean(queries).select("id", F.xxhash64("text").alias("name"), "text").dropDuplicates(["id", "name"])
             .mapInArrow(_query_terms, "query_id long, text long, term long, n long").join(df, "term")
             .groupBy("query_id", "text").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("asked")).repartition(parts)
             .mapInArrow(_query_blocks, ", ".join(f"{name} binary" for name, _ in _QUERY_PARTS)).checkpoint())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[bytes, Queries] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                name = batch.column("query_ids")[row].as_py() + batch.column("texts")[row].as_py()
                if name not in blocks:
                    blocks[name] = Queries(_unpacked(batch, row, _QUERY_PARTS), k)
                Block(_unpacked(batch, row, _PARTS), mean_length).answer(blocks[name])
        for found in blocks.values():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ids), pa.array(found.texts),
                 pa.array([[{"loss": -s, "id": i} for i, s in zip(ids.tolist(), scores.tolist())] for ids, scores in found.best],
                          pa.list_(pa.struct([("loss", pa.float64()), ("id", pa.int64())])))], ["query_id", "text", "best"])

    # Each task meets one part of the index with one part of the queries; few parts keep the number of answers to merge small.
    pairs = index.coalesce(spark.sparkContext.defaultParallelism).crossJoin(asked.hint("shuffle_replicate_nl"))
    answers = map_large_rows(pairs, find, "query_id long, text long, best array<struct<loss:double,id:long>>")
    merged = answers.groupBy("query_id", "text").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.loss")).alias("score"))
