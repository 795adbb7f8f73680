"""Exact similarity join of documents on their sets of word n-grams.

1. Documents with equal sets become one.
2. Blocking. Two sets of at least the required similarity differ in at most D
   n-grams. The hash range is cut into more than D parts, so at least one part
   is the same in both sets, and a hash of each part's content brings the two
   together. Frequent passages do no harm, since a part rarely lies within one.
   All sets that share a part join one block, named after one of them; large
   blocks are split into cells in which every pair still meets.
3. Search. Within a cell, the n-grams' inverted lists answer which documents
   share at least T n-grams with a given one: the short lists are merged, the
   long ones only probed by binary search for the candidates found.
4. Links of all cells are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.components import connected_components
from casework.session import ensure_checkpoint_dir

#: Documents per cell; a block of more is split so that every pair of its parts meets in a cell.
CELL_DOCS = 4_000
#: Upper size of a class of set sizes over its lower size.
CLASS_RATIO = 1.5
#: Long lists probed at once before candidates that can no longer reach T are dropped.
PROBED_LISTS = 32
#: Weight of the list length when lists are divided into short and long ones.
DIVIDE_WEIGHT = 0.01

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct n-grams of ``words`` words, A-Z taken as a-z.

    A text with fewer words gives its whole word sequence as one n-gram; one
    without words gives none.
    """
    found = (text or "").encode("utf-8").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(h):
        return h
    n = min(words, len(h))
    rolled = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        rolled = rolled * _FACTOR + h[k:len(h) - n + 1 + k]
    return np.unique(_mixed(rolled))


@lru_cache(maxsize=None)
def _size_class(size: int) -> tuple[int, int]:
    """The smallest and largest set size of the class that holds ``size``."""
    low = 1
    while (high := max(low + 1, int(low * CLASS_RATIO))) <= size:
        low = high
    return low, high - 1


@lru_cache(maxsize=None)
def _parts(largest: int, percent: int) -> tuple[int, np.ndarray]:
    """D for sets whose smaller one has at most ``largest`` n-grams, and the lower ends of the hash range's parts."""
    differing = largest * (100 - percent) // percent
    count = differing * 5 // 4 + 3
    return differing, np.array([(n << 64) // count for n in range(count)], np.uint64)


def blocking_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets of at least ``percent`` similarity share one.

    For each class of sizes that the smaller set of a pair may be in, every part
    of the hash range that holds an n-gram has a key. All but D of the parts are
    alike in both sets, so the smallest key they share is among the D + 1
    smallest keys of each. Empty parts have keys only where a pair might have
    nothing but empty parts in common.
    """
    size, keys = len(ngrams), []
    total = np.concatenate([[np.uint64(0)], np.cumsum(ngrams)])
    smallest = -(-size * percent // 100)
    while size and smallest <= size:
        _, largest = _size_class(smallest)
        smallest = largest + 1
        differing, ends = _parts(largest, percent)
        if not differing:
            continue
        at = np.append(np.searchsorted(ngrams, ends), size)
        used = at[1:] > at[:-1]
        part = np.arange(len(ends), dtype=np.uint64) + np.uint64(largest << 32)
        key = _mixed((total[at[1:]] - total[at[:-1]]) * _FACTOR + part)
        if len(ends) - used.sum() < len(ends) - differing:
            key = np.sort(key[used])[:differing + 1]
        keys.append(key)
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of a set that stands for all it is linked with, directly or through others.

    ``sets`` are sorted by size. Each is searched for among the smaller ones;
    candidates that are already known to be linked with it are left out.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    postings = np.sort(gram * count + np.repeat(np.arange(count), sizes))
    lists = np.searchsorted(postings, np.arange(gram.max() + 2) * count)
    first = np.cumsum(sizes) - sizes
    root = np.arange(count)
    for x in range(1, count):
        grams = gram[first[x]:first[x] + sizes[x]]
        lengths = lists[grams + 1] - lists[grams]
        least = -(-sizes[x] * percent // 100)
        if (lengths > 1).sum() < least:
            continue
        grams = grams[np.argsort(lengths, kind="stable")]
        n_long = int((least - 1) / (DIVIDE_WEIGHT * np.log2(lengths.max()) + 1))
        short, long = grams[:len(grams) - n_long], grams[len(grams) - n_long:]
        merged = np.concatenate([postings[lists[g]:np.searchsorted(postings, g * count + x)] - g * count for g in short])
        found, shared = np.unique(merged, return_counts=True)
        needed = -(-percent * (sizes[x] + sizes[found]) // (100 + percent))
        for start in range(0, n_long + 1, PROBED_LISTS):
            open_ = (shared + n_long - start >= needed) & (root[found] != root[x])
            found, shared, needed = found[open_], shared[open_], needed[open_]
            probed = long[start:start + PROBED_LISTS]
            if not len(found) or not len(probed):
                break
            wanted = probed[:, None] * count + found
            shared = shared + (postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted).sum(0)
        for other in np.unique(root[found[shared >= needed]]):
            root[root == other] = root[x]
    return root


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [ngram_set(text.as_py(), words) for text in batch.column(1)]
        digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())],
                                         ["doc", "version", "n_ngrams", "digest"])


def _key_batches(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each distinct set of a batch as a 64-bit number with its blocking keys."""
    for batch in batches:
        sets = [ngram_set(text.as_py(), words) for text in batch.column(0)]
        distinct = {int.from_bytes(xxhash.xxh3_128_digest(s.tobytes())[:8], "big", signed=True): s for s in sets if len(s)}
        keys = [blocking_keys(s, percent) for s in distinct.values()]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()),
                                         pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.int64()), lists], ["node", "keys"])


def _search_cells(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Search each cell of rows sorted by cell; gives a link from each document to one that stands for it."""
    cell, sets = None, {}

    def links() -> pa.RecordBatch:
        docs = sorted(sets, key=lambda row: len(sets[row]))
        root = linked([sets[doc] for doc in docs], percent) if len(docs) > 1 else np.arange(len(docs))
        ids = np.array([doc for doc, _ in docs], np.int64)
        moved = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    for batch in batches:
        for key, doc, version, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != cell:
                if sets:
                    yield links()
                cell, sets = key, {}
            sets[doc, version] = ngram_set(text, words)
    if sets:
        yield links()


def similarity_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` %.

    Columns: ``id_col``, n_ngrams (distinct n-grams of ``words`` words) and
    component_id, the smallest id reachable over links, a document's own
    included. Null texts and texts without words are linked with nothing. Ids are
    whole numbers; a row without one has a null component and links nothing, and
    rows that repeat an id count as one document, linked by each of its texts.
    Every input row gives one row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("version"))  # tells the texts of a repeated id apart
    described = docs.mapInArrow(partial(_describe, words=words), "doc long, version long, n_ngrams long, digest binary").checkpoint()
    known = described.where("doc IS NOT NULL AND digest IS NOT NULL")
    same = known.groupBy("digest").agg(F.min("doc").alias("first"), F.min_by("version", "doc").alias("version"))
    keyed = (docs.where("doc IS NOT NULL").select("text")
             .mapInArrow(partial(_key_batches, words=words, percent=percent), "node long, keys array<long>")
             .select("node", F.explode("keys").alias("key"))
             # The joins below ask for this too; said here, both uses share one shuffle.
             .where("node IS NOT NULL AND key IS NOT NULL").repartition("key"))
    shared = (keyed.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
              .where("leader != last").drop("last"))
    node = F.conv(F.substring(F.hex("digest"), 1, 16), 16, -10).cast("long")
    members = (keyed.join(shared, "key").select("leader", "node").distinct()
               .join(same.select(node.alias("node"), F.col("first").alias("doc"), "version"), "node").select("leader", "doc", "version").checkpoint())
    parts = members.groupBy("leader").agg(F.ceil(F.count("*") / CELL_DOCS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc", "version"), F.col("parts")).cast("int")
    cells = (members.join(parts, "leader").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("doc", "version", F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    links = (cells.join(docs, ["doc", "version"]).select("cell", "doc", "version", "text")
             .repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(partial(_search_cells, words=words, percent=percent), "a long, b long"))
    content = F.xxhash64("digest")
    repeated = (described.where("doc IS NOT NULL").groupBy("doc").agg(F.min(content).alias("low"), F.max(content).alias("high"))
                .where("low != high").select("doc"))
    own_texts = (known.select("doc", "digest").join(repeated, "doc").join(same, "digest").where("doc != first")
                 .select(F.col("doc").alias("a"), F.col("first").alias("b")))
    components = connected_components(links.unionAll(own_texts))
    return (described.select("doc", "n_ngrams", "digest").join(same, "digest", "left")
            .join(components, F.coalesce("first", "doc") == F.col("node"), "left")
            .select(F.col("doc").alias(id_col), "n_ngrams", F.when(F.col("doc").isNotNull(), F.coalesce("component", "first", "doc")).alias("component_id")))
