"""Resolution of "not modified" records in a web archive.

A crawler that is told a page has not changed stores a revisit record without
the page. Each revisit is resolved to the latest earlier full response of the
same canonical URL, if its validators (ETag, Last-Modified) agree, and takes
over that response's headers, updated by those it may update.

The as-of join runs in time-ordered stretches. Records are range-partitioned by
URL, time and id, so one often-crawled URL is spread over many stretches; within
a stretch a running window finds the earlier response, and a stretch's first
revisits take the last response of the stretches before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import ensure_checkpoint_dir

#: Headers that describe the stored body or one connection; a revisit never changes them.
FIXED_HEADERS = ["content-length", "content-encoding", "content-type", "content-range", "connection", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, user, default port, "www." prefix, fragment and closing slash, host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://", ""), "#.*$", "")
    host = F.lower(F.regexp_extract(rest, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r":(80|443)$", ""), r"^www\.", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, "^[^/?]*(.*)$", 1), r"/+($|\?)", "$1"))


def parse_headers(block: Column) -> Column:
    """An HTTP header block as a map from lower-case names to values; repeated headers are joined by commas."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    pairs = F.transform(lines, lambda x: F.struct(F.lower(F.substring_index(x, ":", 1)).alias("name"),
                                                  F.trim(F.regexp_replace(x, "^[^:]*:", "")).alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.array_join(
        F.transform(F.filter(pairs, lambda p: p["name"] == n), lambda p: p["value"]), ", ")))


def merged_headers(stored: Column, update: Column) -> Column:
    """Stored headers with those of a revisit in their place, except the fixed ones and any its Connection header names."""
    own = F.transform(F.split(F.coalesce(F.lower(update["connection"]), F.lit("")), ","), lambda x: F.trim(x))
    allowed = F.map_filter(update, lambda name, _: ~name.isin(FIXED_HEADERS) & ~F.array_contains(own, name))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def _same_validators(stored: Column, revisit: Column) -> Column:
    """Whether every validator that both sides have agrees; null if they have none in common."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.when(tag(stored).isNotNull() & tag(revisit).isNotNull(), tag(stored) == tag(revisit)).otherwise(
        stored["last-modified"] == revisit["last-modified"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each revisit record with the response it stands for.

    ``records`` has record_id (unique), url, captured_at, status (HTTP status; 304
    marks a revisit, 200 a full response, others are ignored) and header_block.
    Columns of the result: record_id, url, captured_at, outcome, refers_to (the
    response's record_id) and headers (merged). The outcome is "resolved",
    "unchecked" (no validator in common), "changed" (the validators differ; nothing
    is merged) or "missing" (no earlier response, or no URL or time). At equal
    times the smaller record_id is earlier. Other columns are ignored.
    """
    ensure_checkpoint_dir(records.sparkSession)
    order = ["key", "captured_at", "record_id"]
    usable = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", "status", parse_headers(F.col("header_block")).alias("own"),
        F.when(F.col("captured_at").isNotNull(), canonical_url(F.col("url"))).alias("key"))
    rows = (usable.where("key IS NOT NULL").repartitionByRange(*order)
            .withColumn("stretch", F.spark_partition_id()).checkpoint())
    response = F.when(F.col("status") == 200, F.struct("record_id", "own"))
    running = Window.partitionBy("key", "stretch").orderBy("captured_at", "record_id")
    found = rows.withColumn("response", F.last(response, ignorenulls=True).over(running)).where("status = 304")
    last = (rows.where("status = 200").groupBy("key", "stretch")
            .agg(F.max_by(F.struct("record_id", "own"), F.struct("captured_at", "record_id")).alias("last")))
    open_ = found.where("response IS NULL").select("key", "stretch").distinct().withColumn("last", F.lit(None).cast(last.schema["last"].dataType))
    earlier = Window.partitionBy("key").orderBy("stretch").rangeBetween(Window.unboundedPreceding, -1)
    before = (last.unionAll(open_.select("key", "stretch", "last"))
              .withColumn("before", F.last("last", ignorenulls=True).over(earlier))
              .groupBy("key", "stretch").agg(F.first("before", ignorenulls=True).alias("before")))
    joined = (found.where("response IS NOT NULL").unionAll(
        found.where("response IS NULL").join(before, ["key", "stretch"], "left").withColumn("response", F.col("before")).select(found.columns))
        .select("record_id", "url", "captured_at", "own", "response"))
    lost = usable.where("key IS NULL AND status = 304").select(
        "record_id", "url", "captured_at", "own", F.lit(None).cast(joined.schema["response"].dataType).alias("response"))
    stored = F.col("response")["own"]
    same = _same_validators(stored, F.col("own"))
    outcome = (F.when(F.col("response").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked"))
    return (joined.unionAll(lost).withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(F.col("outcome") != "changed", F.col("response")["record_id"]).alias("refers_to"),
        F.when(F.col("outcome").isin("resolved", "unchecked"), merged_headers(stored, F.col("own"))).alias("headers")))
