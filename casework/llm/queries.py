"""The operators applied to the whole document and page tables of a data folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import byte_bpe, encode, line_dedup, packing, personal_data, quality_classifier, quality_rules, ranked_search, repeated_passages, similarity_join, token_counts
from casework.session import ensure_checkpoint_dir
from casework.sources.tables import scan_table

#: The id that closes a document in a packed sequence.
END_OF_DOCUMENT = 2


def token_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every context limit keeps of the documents, counted in exact tokens."""
    encoded = encode.encode_texts(scan_table(spark, data_dir, "documents"), byte_bpe.default_tokenizer_path())
    ensure_checkpoint_dir(spark)
    # The small histogram is used twice; storing it keeps the texts from being encoded twice.
    return token_counts.context_limits(token_counts.length_histogram(encoded).checkpoint())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    encoded = encode.encode_texts(scan_table(spark, data_dir, "documents"), byte_bpe.default_tokenizer_path())
    return packing.pack_pieces(packing.cut_pieces(encoded, END_OF_DOCUMENT))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    return encode.round_trip_digests(scan_table(spark, data_dir, "documents"), byte_bpe.default_tokenizer_path())


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, text, dropped, bitmap = batch.columns
        kept = [line_dedup.kept_lines(t, b) for t, b in zip(text.to_pylist(), bitmap.to_pylist())]
        lines = [(t or "").count("\n") + 1 for t in text.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [doc, pa.array(lines, pa.int64()), pa.array([n or 0 for n in dropped.to_pylist()], pa.int64()),
             pa.array([hashlib.sha256("\n".join(k).encode()).hexdigest() for k in kept])],
            ["doc_id", "n_lines", "n_dropped", "kept_sha256"])


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat a line of an earlier document, and a digest of the rest."""
    docs = scan_table(spark, data_dir, "documents").select("doc_id", "text")
    bitmaps = line_dedup.line_keep_bitmaps(docs)
    return (docs.join(bitmaps.hint("shuffle_hash"), "doc_id", "left")
            .select("doc_id", "text", "n_dropped", "keep_bitmap")
            .mapInArrow(_digest_lines, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = scan_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.col("text")
    measured = (quality_rules.judge(docs)
                .select("doc_id", quality_rules.word_count(text).alias("n_words"), quality_rules.word_chars(text).alias("word_chars"),
                        quality_rules.count_chars(text, quality_rules.SYMBOLS).alias("n_symbols"),
                        quality_rules.repeated_lines(text).alias("n_dup_lines"),
                        quality_rules.repeated_words(text).alias("n_repeat_words"), "rejected_by"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
            .drop("rejected_by"))  # which of several failed rules is told depends on their measured order


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document under a Jaccard similarity of 0.9 on three-word shingles."""
    return (similarity_join.similarity_components(scan_table(spark, data_dir, "documents"), words=3, percent=90)
            .withColumnRenamed("n_ngrams", "n_shingles"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed formats, and all spans as text."""
    found = personal_data.find_personal_data(scan_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("fixed_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from four fifths of the labels."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scores = quality_classifier.quality_scores(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "labels"), remainder != 0)
    return scores.select("doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for the text of every twentieth one."""
    docs = scan_table(spark, data_dir, "documents")
    return ranked_search.search(docs, docs.where("doc_id % 20 = 0"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in 200-byte strings found elsewhere too, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(scan_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
