"""Classification codes suggested from the words of a narrative, by multinomial naive Bayes.

The model is two tables of counts: rows and word occurrences per code, and
occurrences per code and word. A code's score is the logarithm of its share of
rows plus, for each word of a narrative that the training rows know, the
logarithm of the word's smoothed share among the code's words.

Scoring brings the model to the narratives in blocks: a block of narratives
meets only the counts of words that occur in it. A task therefore holds the words
of one block, never the whole vocabulary, and a word that every narrative
contains is sent once per block instead of once per narrative.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.sources.tables import write_table

#: Each code system and the staging column that holds its code.
CODE_SYSTEMS = {"nature": "nature_code", "body_part": "body_part_code", "event": "event_code", "source": "source_code"}
#: Narratives that are scored together.
BLOCK_ROWS = 4096


def words_of(text: Column | str) -> Column:
    """The maximal runs of letters A-Z of a text, in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z]+"), F.lit(0)), F.lower)


def _given_codes() -> Column:
    return F.array(*[F.struct(F.lit(system).alias("code_system"), F.col(column).cast("long").alias("code"))
                     for system, column in CODE_SYSTEMS.items()])


def learn(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts from staging rows: (code_system, code, rows, words) and (word, code_system, code, occurrences).

    Rows without a narrative, and codes that are NULL, teach nothing.
    """
    rows = (staged.where(F.col("final_narrative").isNotNull())
            .select(words_of("final_narrative").alias("words"), F.explode(_given_codes()).alias("given"))
            .where(F.col("given.code").isNotNull()))
    codes = rows.groupBy("given.code_system", "given.code").agg(F.count("*").alias("rows"), F.sum(F.size("words")).alias("words"))
    counts = (rows.select("given.*", F.explode("words").alias("word"))
              .groupBy("word", "code_system", "code").agg(F.count("*").alias("occurrences")))
    return codes, counts


def save(model: tuple[DataFrame, DataFrame], path: str) -> None:
    """Store both tables of a model under ``path``."""
    for name, table in zip(("codes", "counts"), model):
        write_table(table, f"{path.rstrip('/')}/{name}")


def load(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The model stored under ``path``."""
    return tuple(spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in ("codes", "counts"))


def _score_block(systems: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """Score the narratives of one block with the counts of their words.

    ``systems`` has, per code system, its codes, the log share of rows of each and
    the log of each one's smoothed number of words.
    """
    def run(key: tuple, lines: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        number = {word: n for n, word in enumerate(counts["word"].unique())}
        row, column = [], []
        for n, words in enumerate(lines["words"]):
            for word in words if words is not None else ():
                if word in number:
                    row.append(n)
                    column.append(number[word])
        row, column = np.array(row, np.int64), np.array(column, np.int64)
        found = []
        for system, (codes, prior, total) in systems.items():
            mine = counts[counts["code_system"] == system]
            logs = np.zeros((len(number), len(codes)))
            at = mine["word"].map(number).to_numpy(np.int64)
            logs[at, np.searchsorted(codes, mine["code"].to_numpy())] = np.log1p(mine["occurrences"].to_numpy())
            known = np.zeros(len(number), bool)
            known[at] = True
            scores = np.tile(prior, (len(lines), 1))
            used = known[column]
            starts = np.flatnonzero(np.diff(row[used], prepend=-1))
            if len(starts):
                gains = logs[column[used]] - total
                scores[row[used][starts]] += np.add.reduceat(gains, starts)
            best = scores.argmax(axis=1)
            share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            missing = lines["words"].isna().to_numpy()
            found.append(pd.DataFrame({
                "delivery_id": lines["delivery_id"], "line_number": lines["line_number"], "code_system": system,
                "suggested_code": pd.array(codes[best], "Int64"), "confidence": share}))
            found[-1].loc[missing, ["suggested_code", "confidence"]] = None
        return pd.concat(found)
    return run


def suggest(lines: DataFrame, model: tuple[DataFrame, DataFrame], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The likeliest code of each system for every delivered line, from its narrative alone.

    ``lines`` are staging rows with delivery_id and line_number. Gives one row per
    line and system: given_code, suggested_code and confidence, the last two NULL
    without a narrative or where nothing was learned for the system.
    """
    codes, counts = model
    facts = codes.orderBy("code_system", "code").toPandas()  # one row per code of the four lists
    vocabulary = {r["code_system"]: r["n"] for r in
                  counts.groupBy("code_system").agg(F.count_distinct("word").alias("n")).collect()}
    systems = {}
    for system, group in facts.groupby("code_system"):
        rows, words = group["rows"].to_numpy(float), group["words"].to_numpy(float)
        systems[system] = (group["code"].to_numpy(), np.log(rows / rows.sum()), np.log(np.maximum(words + vocabulary.get(system, 0), 1)))
    given = lines.select("delivery_id", "line_number", F.inline(_given_codes())).withColumnRenamed("code", "given_code")
    if not systems:
        return given.select("*", F.lit(None).cast("long").alias("suggested_code"), F.lit(None).cast("double").alias("confidence"))
    blocks = max(1, -(-lines.count() // block_rows))
    texts = lines.select("delivery_id", "line_number", words_of("final_narrative").alias("words"),
                         F.pmod(F.xxhash64("delivery_id", "line_number"), F.lit(blocks)).alias("block"))
    needed = texts.select("block", F.explode("words").alias("word")).distinct().join(counts, "word").withColumnRenamed("block", "of_block")
    suggested = texts.groupBy("block").cogroup(needed.groupBy("of_block")).applyInPandas(
        _score_block(systems), "delivery_id long, line_number long, code_system string, suggested_code long, confidence double")
    return given.join(suggested, ["delivery_id", "line_number", "code_system"], "left")
