"""The document queries over a small folder of invented texts, each against a plain version."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from casework.llm import byte_bpe, queries, repeated_passages


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Invented texts: passages inside others, copies, runs of one letter, repeats within a text, odd and repeated rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgé🙂", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (30, 60, 120, 400)]
    found = [None, "", "a", "é" * 99, "é" * 100, "x" * 5000, "x" * 199, "the same words " * 300]
    for _ in range(80):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(3)]
        found.append(rng.choice(passages).join(parts) if rng.random() < 0.5 else "\n".join(parts))
    return [*enumerate(found + found[20:25]), (7, found[7]), (None, found[30]), (None, "short")]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en", "clash", 0) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        path + "/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("nothing"))
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path + "/documents.parquet")
    return path


def without_repeats(texts, length=200):
    """Every string of ``length`` bytes counted, and all bytes of those found more than once taken out."""
    data = [(t or "").encode() for _, t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for (key, _), d in zip(texts, data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((gone[:-1] & ~gone[1:]).sum())
        yield key, len(d), int(gone.sum()), spans, sha(bytes(b for b, g in zip(d, gone) if not g))


def test_repeated_passages(spark, folder, empty_folder, texts):
    got = [tuple(r) for r in queries.repeated_passage_removal(spark, folder).collect()]
    assert Counter(got) == Counter(without_repeats(texts))
    assert queries.repeated_passage_removal(spark, empty_folder).count() == 0


def test_repeated_passages_across_blocks_and_batches(spark, folder, texts, monkeypatch):
    docs = spark.read.parquet(folder + "/documents.parquet")
    want = Counter((k, n) for k, _, _, _, n in without_repeats(texts))
    for batches in (1, 5):
        rows = repeated_passages.remove_repeated_passages(docs, batches=batches).select("doc_id", "kept").collect()
        assert Counter((k, sha(bytes(kept))) for k, kept in rows) == want
    monkeypatch.setattr(repeated_passages, "_BLOCK", 300)
    data = "".join(random.Random(1).choices("ab ", k=2000)).encode()
    whole = [part for part in repeated_passages._anchors(data)]
    starts, counts = repeated_passages._read_places(data, np.concatenate([p[2] for p in whole]))
    assert np.array_equal(np.repeat(starts, counts) + np.concatenate([np.arange(c) for c in counts]), np.arange(2000 - 199))


def test_token_round_trip(spark, folder, empty_folder, texts):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(byte_bpe.default_tokenizer_path())
    want = Counter()
    for key, text in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want[key, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(plain.decode(ids, skip_special_tokens=False).encode())] += 1
    assert Counter(tuple(r) for r in queries.token_round_trip(spark, folder).collect()) == want
    assert queries.token_round_trip(spark, empty_folder).count() == 0


def test_token_length_limits(spark, folder, empty_folder, texts):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(byte_bpe.default_tokenizer_path())
    lengths = [len(plain.encode(t or "", add_special_tokens=False).ids) for _, t in texts]
    rows = queries.token_length_limits(spark, folder).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r["n_tokens"]
        assert r["documents"] == lengths.count(limit)
        assert r["documents_longer"] == sum(n > limit for n in lengths)
        assert r["tokens_longer"] == sum(n for n in lengths if n > limit)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
    assert queries.token_length_limits(spark, empty_folder).count() == 0
