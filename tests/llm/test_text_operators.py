"""Each text operator against a plain version of itself, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casework.llm import (byte_bpe, components, encode, line_dedup, packing, personal_data, quality_classifier, quality_rules,
                          ranked_search, revisits, similarity_join, token_counts)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, doc string, label string, spans string"


def words_of(text):
    return WORDS.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, exact and near copies, shared lines, and odd rows."""
    rng = random.Random(5)
    vocab = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    found = [None, "", " \n\t", "one", "One", "a b", "🙂 é\n\n\nshared line number one\n", "x" * 3000, "the same " * 400]
    for _ in range(60):
        text = [rng.choice(vocab) for _ in range(rng.randint(5, 120))]
        found.append("SHARED line number one \n" * rng.randint(0, 2) + " ".join(text))
        for _ in range(rng.randint(0, 4)):
            copy = list(text)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocab)
            found.append("\n".join([" ".join(copy[:20]), " ".join(copy[20:])]))
    return list(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_gives_the_tokenizers_ids(docs, empty, texts):
    from tokenizers import Tokenizer
    path = byte_bpe.default_tokenizer_path()
    plain = Tokenizer.from_file(path)
    for size in (50, 100_000):
        rows = encode.decode_ids(encode.encode_texts(docs, path, segment_chars=size), path).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row["doc_id"]][1] or ""
            assert np.frombuffer(row["ids"], np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids
            assert row["decoded"] == text
    assert encode.encode_texts(empty, path).count() == 0


def test_joined_segments_equal_the_whole():
    from tokenizers import Tokenizer
    bpe, plain = byte_bpe.load_bpe(byte_bpe.default_tokenizer_path()), Tokenizer.from_file(byte_bpe.default_tokenizer_path())
    rng = random.Random(1)
    for _ in range(1500):
        letters = rng.choice([["a", "b", "s", "'", " "], ["é", "語", "a"], [" ", "\n"], ["-", "'", "s"], ["🙂", "a", "<|endoftext|>"], ["the", "ing"]])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 60)))
        runs = {}
        for run, part in encode.segments(text, rng.choice([4, 9, 30]), bpe.specials):
            runs.setdefault(run, []).append(bpe.encode(part))
        joined = np.concatenate([encode.join_tree(bpe, parts) for parts in runs.values()])
        assert joined.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_context_limits(spark, empty):
    lengths = [0, 3, 3, 5, 5000, 9000, None]
    table = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    known = np.array([n or 0 for n in lengths])
    rows = token_counts.context_limits(token_counts.length_histogram(table)).collect()
    assert {r["n_tokens"] for r in rows} == set(known.tolist())
    for r in rows:
        limit = r["n_tokens"]
        assert (r["documents_longer"], r["truncated_tokens"]) == ((known > limit).sum(), np.minimum(known, limit).sum())
        assert r["share_within"] == pytest.approx((known <= limit).mean())


def test_packing_places_every_piece_once(docs, empty):
    path = byte_bpe.default_tokenizer_path()
    encoded = encode.encode_texts(docs, path)
    rows = packing.pack_pieces(packing.cut_pieces(encoded, end_id=2, capacity=64), capacity=64).collect()
    assert sum(r["length"] for r in rows) == sum(r["n_tokens"] + 1 for r in encoded.collect())
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert packing.pack_pieces(packing.cut_pieces(encode.encode_texts(empty, path), 2)).count() == 0


def test_exact_sums_fill_sequences():
    counts = np.zeros(11, np.int64)
    counts[[7, 3, 5, 6, 2]] = [4, 4, 2, 3, 6]
    plan = packing.plan_sequences(counts)
    assert sum(times for _, times in plan) == 8  # 80 tokens in eight full sequences
    assert all(sum(parts) == 10 for parts, _ in plan)


def test_repeated_lines_stay_in_their_first_document(docs, empty, texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower() if line.isascii() else line.strip(" \t\n\x0b\f\r")
    first = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    rows = line_dedup.drop_repeated_lines(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]][1]
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 10 or first[key(x)] == row["doc_id"]]
        assert (row["text"] or "") == "\n".join(kept) and row["doc"] == "clash"
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_quality_statistics_and_verdicts(docs, empty, texts):
    text = F.col("text")
    rows = quality_rules.judge(docs, sample_rows=50).select(
        "doc_id", "rejected_by", quality_rules.word_count(text).alias("n"), quality_rules.repeated_words(text).alias("r"),
        quality_rules.repeated_lines(text).alias("lines")).collect()
    for row in rows:
        raw = texts[row["doc_id"]][1] or ""
        w = WORDS.findall(raw)
        grams = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for k in range(3)}
        lines = [x for x in raw.split("\n") if WORDS.search(x)]
        assert (row["n"], row["r"], row["lines"]) == (len(w), len(covered), len(lines) - len(set(lines)))
        assert row["rejected_by"] is not None or (len(w) >= 50 and len(covered) <= len(w) / 2)
    assert quality_rules.judge(empty).count() == 0


def test_rules_run_by_rejections_per_second():
    slow, idle, quick = (quality_rules.Rule(n, None) for n in ("slow", "idle", "quick"))
    assert quality_rules.order_rules([(slow, 2.0, 0.5), (idle, 0.1, 0.0), (quick, 0.1, 0.2)]) == [quick, slow, idle]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similarity_components_equal_all_pairs(docs, texts, n, percent):
    sets = []
    for _, text in texts:
        w = words_of(text)
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    repeated = docs.unionAll(docs.where("doc_id < 20"))
    rows = similarity_join.similarity_components(repeated, n, percent).distinct().collect()
    assert {(r["doc_id"], r["n_ngrams"], r["component_id"]) for r in rows} == {(i, len(s), root[i]) for i, s in enumerate(sets)}


def test_all_texts_of_a_repeated_id_link_it(spark):
    text = lambda start, last: " ".join(f"w{n}" for n in range(start, start + 100)) + last
    rows = [(5, text(0, "")), (5, text(200, "")), (5, ""), (2, text(0, " x")), (3, text(200, " y")), (4, text(400, "")), (6, text(400, "")), (6, text(0, " z"))]
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        found = [(r["doc_id"], r["component_id"]) for r in similarity_join.similarity_components(table, 3, 80).collect()]
        assert sorted(found) == sorted((i, 2) for i, _ in rows)


def test_large_blocks_are_split_into_cells(docs, monkeypatch):
    whole = set(similarity_join.similarity_components(docs, 3, 80).collect())
    monkeypatch.setattr(similarity_join, "CELL_DOCS", 2)
    assert set(similarity_join.similarity_components(docs, 3, 80).collect()) == whole


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_personal_data_and_redaction(spark, empty):
    # Invented addresses and numbers; the card number is a well-known test number.
    text = "é write to ann.b@mail.example.com, call +1 (555) 010-9999 or see 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111."
    rows = [(1, text), (2, None), (3, ""), (4, "no data, only 12 words"), (5, "a@b.cc" * 3), (1, text)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = [(s["kind"], s["value"]) for s in found[0]["fixed_spans"]]
    assert spans == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(text[s["start"]:s["end"]] == s["value"] for s in found[0]["fixed_spans"])
    assert [len(r["fixed_spans"]) for r in found[1:4]] == [0, 0, 0]
    cleaned = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert cleaned[0]["text"].startswith("é write to <EMAIL>, call <PHONE> or see <IP> not") and cleaned[1]["text"] is None
    assert personal_data.redact(empty).count() == 0


def test_boosted_trees_find_unnamed_secrets(spark):
    # Made-up tokens; every third one has no name in front of it.
    rng = random.Random(3)
    rows = []
    for i in range(300):
        token = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append((i, f"log in with token = \"{token}\" now" if i % 3 else f"order 2024-{i:08d}-part of the list"))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(any(s["kind"] == "secret" for s in r["spans"]) == bool(r["doc_id"] % 3) for r in found)


def test_boosted_trees_add_keys_that_no_word_names(spark, monkeypatch):
    # Made-up tokens behind a naming word, and made-up keys of another make in the middle of a sentence.
    rng = random.Random(6)
    rows = []
    for i in range(300):
        token = "".join(rng.choices("0123456789abcdef", k=40))
        key = "QZXA" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ", k=12)) + "7K42"
        rows.append((i, [f"log in with token = \"{token}\" now", f"token: {token}", f"and then {key} came up", f"order 2024-{i:08d}-part of the list"][i % 4]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    secrets = lambda: {r["doc_id"] % 4 for r in personal_data.find_personal_data(docs).where("exists(spans, s -> s.kind = 'secret')").collect()}
    assert secrets() == {0, 1, 2}
    monkeypatch.setattr(personal_data, "train", lambda *_: (None, {}))
    assert secrets() == {0, 1}  # without the trees only the named ones


def test_texts_full_of_numbers(spark):
    # Made-up numbers; every third one is an address or a named phone number.
    one = ["10.0.{}.{} é", "call (555) 010-9{:03d}{}", "7{}-{:03d}"]
    text = " ".join(one[i % 3].format(i % 200, i % 100) for i in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.find_personal_data(docs).first()
    spans = row["spans"]
    assert [(s["start"], s["end"]) for s in spans if s["kind"] == "ip"] == [m.span() for m in re.finditer(r"10\.0\.\d+\.\d+", text)]
    assert all(text[s["start"]:s["end"]] == s["value"] for s in spans)
    expected, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if s["start"] >= at:  # of overlapping spans the first gives the tag
            expected += [text[at:s["start"]], f"<{s['kind'].upper()}>"]
        at = max(at, s["end"])
    assert personal_data.redact(docs).first()["text"] == "".join(expected) + text[at:]


def test_secrets_are_found_behind_many_other_spans(spark):
    # Made-up addresses and tokens; the tokens all come after 21,000 addresses.
    rng = random.Random(4)
    rows = [(i, " ".join(f"name{i}.{k}@mail.example.com" for k in range(10))) for i in range(2100)]
    for i in range(3000, 3100):
        token = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append((i, f"log in with token = \"{token}\" now" if i % 2 else f"order 2024-{i:08d}-part of the list"))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 3000").collect()
    assert len(found) == 100
    assert all(any(s["kind"] == "secret" for s in r["spans"]) == bool(r["doc_id"] % 2) for r in found)


def test_personal_data_outside_the_fixed_formats(spark):
    # Made-up numbers and addresses; the card number is a well-known test number.
    wanted = [("please call (555) 010-{:04d} today", "phone"), ("host 2001:db8::{:x}: no answer", "ip"), ("mail ops{}@intranet now", "email"),
              ("from 2001:db8:0:0:1:0:0:{:x}.", "ip"), ("card 3782 822463 10005, order {}", "card")]
    others = ["call on 2024-01-15, item {}", "card 1234 5678 1234 {:04d}", "part 77-{:04d}-3311 of the list", "at 12:30:45 x[2::{}]", "bad::cafe {}"]
    rows = [(i, f"+1 (555) 010-{i:04d} and " + text.format(i), kind) for i in range(1000, 1040)
            for text, kind in [*wanted, *((t, None) for t in others)]]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()
    for r in found:
        assert [s["kind"] for s in r["spans"] if s not in r["fixed_spans"]] == ([r["kind"]] if r["kind"] else []), r["text"]
    few = spark.createDataFrame([(1, "tel. 555 010 9999")], "doc_id long, text string")
    assert personal_data.redact(few).first()["text"] == "tel. <PHONE>"


def test_quality_scores_on_held_out_labels(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    rows = [(i, " ".join((word() if i % 4 else word().upper() + "!!") for _ in range(60)), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, 1), (3, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.quality_scores(table, labels, F.col("doc_id") < 300).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    assert all((scores[i] >= 0.5) == bool(q) for i, _, q in rows[300:])
    with pytest.raises(ValueError, match="labelled"):
        quality_classifier.quality_scores(table, labels, F.lit(False))
    assert quality_classifier.quality_scores(table.limit(0), labels, F.lit(True)).count() == 0


def test_isotonic_levels_pool_violations():
    scores, rates = quality_classifier.isotonic_levels(np.array([0.0, 1, 2, 3]), np.array([0.0, 2, 0, 2]), np.array([2.0, 2, 2, 2]))
    assert rates.tolist() == [0, 0.5, 1] and scores.tolist() == [0, 1.5, 3]


def test_search_equals_scoring_every_document(docs, empty, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 4)
    bags = {i: Counter(words_of(t)) for i, t in texts}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    df = Counter(w for b in bags.values() for w in b)

    def score(query, doc):
        length = sum(doc.values())
        return sum(n * np.log(1 + (len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * doc[w] * 2.2 / (doc[w] + 1.2 * (0.25 + 0.75 * length / mean))
                   for w, n in query.items() if w in doc)

    found = {}
    for r in ranked_search.search(docs, docs.where("doc_id % 5 = 0"), k=4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["score"])
    for i in range(0, len(texts), 5):
        best = sorted((s for d in bags.values() if (s := score(bags[i], d)) > 0), reverse=True)[:4]
        assert found.get(i, []) == pytest.approx(best)
    assert ranked_search.search(empty, docs).count() == 0 and ranked_search.search(docs, empty).count() == 0


def test_blocks_of_other_words_are_left_out(monkeypatch):
    rng = random.Random(5)
    # Made-up words: two languages that share none.
    texts = [" ".join(rng.choices([f"{'ab'[i % 2]}{n}" for n in range(60)], k=40)) for i in range(200)]
    group = ranked_search.similar_groups([ranked_search.text_terms(t)[0] for t in texts], 2)
    assert set(group[::2]).isdisjoint(group[1::2])
    monkeypatch.setattr(ranked_search, "GROUPS", 2)
    rows = pa.record_batch([pa.array(range(200)), pa.array(texts)], ["id", "text"])
    blocks = [ranked_search.Block(ranked_search._unpacked(b, 0, ranked_search._PARTS), 40.0) for b in ranked_search._build_blocks(iter([rows]))]
    terms, counts = ranked_search.text_terms(texts[0])
    queries = ranked_search.Queries({"query_ids": np.array([0]), "texts": np.array([0]), "sizes": np.array([len(terms)]), "asked": terms,
                                     "weights": counts.astype(float)}, 3)
    scored = []
    monkeypatch.setattr(ranked_search.Block, "_scores", lambda self, *args, real=ranked_search.Block._scores: scored.append(self) or real(self, *args))
    for block in blocks:
        block.answer(queries)
    assert len(blocks) == 2 and len(scored) == 1 and queries.best[0][0][0] == 0


def test_large_rows_reach_a_task_one_by_one(spark):
    ranked_search.ensure_checkpoint_dir(spark)
    sizes = lambda batches: (pa.record_batch([pa.array([b.num_rows])], ["n"]) for b in batches)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["n"] for r in ranked_search.map_large_rows(spark.range(40), sizes, "n long").collect()} == {1}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_repeated_queries_keep_all_their_answers(spark, docs):
    one, two = docs.where("doc_id = 20"), docs.where("doc_id = 40").withColumn("doc_id", F.lit(20).cast("long"))
    answers = lambda queries: sorted(tuple(r) for r in ranked_search.search(docs, queries, k=4).collect())
    assert len(answers(one)) == 4
    assert answers(one.unionAll(one)) == answers(one)
    assert answers(one.unionAll(two)) == sorted(answers(one) + answers(two))


def test_revisits_take_the_latest_earlier_response(spark):
    # Made-up crawl records.
    ok = "HTTP/1.1 200 OK\r\nContent-Length: 9\r\nETag: \"{}\"\r\nX: old"
    rows = [
        (1, "http://www.A.org:80/p/", 10, 200, ok.format(1)), (2, "https://a.org/p#top", 20, 200, ok.format(2)),
        (3, "a.org/p", 15, 304, "HTTP/1.1 304\r\nETag: W/\"1\"\r\nContent-Length: 0\r\nX: new"),
        (4, "http://a.org/p", 25, 304, "ETag: \"1\""), (5, "http://a.org/p", 5, 304, None), (6, None, 30, 304, "ETag: \"2\""),
        (7, "http://a.org/p", 26, 304, ""), (8, "http://a.org/p", None, 304, ""), (9, "http://a.org/p", 1, 500, "")]
    rows += [(n, "http://hot.org/", n, 304, "ETag: \"7\"") for n in range(101, 160)] + [(100, "http://hot.org", 100, 200, ok.format(7))]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at long, status int, header_block string")
    found = {r["record_id"]: r for r in revisits.resolve_revisits(table).collect()}
    assert {n: (found[n]["outcome"], found[n]["refers_to"]) for n in range(3, 9)} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("missing", None), 7: ("unchecked", 2), 8: ("missing", None)}
    assert found[3]["headers"] == {"content-length": "9", "etag": 'W/"1"', "x": "new"}
    assert all(found[n]["refers_to"] == 100 for n in range(101, 160)) and len(found) == 65
    assert revisits.resolve_revisits(table.limit(0)).count() == 0
