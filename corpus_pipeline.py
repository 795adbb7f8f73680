"""From raw documents to packed training sequences, in five stages.

Each stage reads what the stage before wrote, so a failed run can be followed
from its last complete stage and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import byte_bpe, encode, line_dedup, packing, personal_data, quality_rules, similarity_join
from casework.llm.queries import END_OF_DOCUMENT
from casework.session import join_path, new_run_folder
from casework.sources.tables import scan_table


def _with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.judge(docs, result_col="rejected_by").where("rejected_by IS NULL").drop("rejected_by")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    return _with_size(line_dedup.drop_repeated_lines(docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies, and every other document."""
    groups = similarity_join.similarity_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with tags in place of personal data."""
    return _with_size(personal_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    encoded = encode.encode_texts(docs, byte_bpe.default_tokenizer_path())
    return packing.pack_pieces(packing.cut_pieces(encoded, END_OF_DOCUMENT))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_near_copy),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder; gives the packed pieces."""
    docs, folder = scan_table(spark, data_dir, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
