"""Resolution of not-modified records in web archives.

A revisit record says that a page had not changed since an earlier capture and
carries no content.  An as-of join on the canonical address finds the latest
earlier full response; if the validators agree, the revisit stands for that
response with its headers brought up to date.

Captures are range-partitioned by address and time, so one address may spread
over many tasks.  Each task looks back within its own rows, and a small table
of the last response per task and address carries over what came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigroup.llm.storage import ascii_lower, written

#: Headers that a not-modified response must not change in the stored one.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
]
#: Parameters that say where a visitor came from and never choose what a page shows.
TRACKING = r"(?i)(^|&)(utm_[^=&]*|gclid|fbclid)(=[^&]*)?(?=&|$)"


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port, fragment, tracking parameters and final slash."""
    url = F.regexp_replace(F.coalesce(url, F.lit("")), r"#.*$", "")
    host = F.regexp_replace(ascii_lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.\-]*://)?([^/?]*)", 1)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.\-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"\?(.*)$", 1), TRACKING, ""), "^&+", "")
    query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, newer: Column) -> Column:
    """The stored headers, with those that ``newer`` may replace or add."""
    listed = F.split(F.lower(F.coalesce(header(newer, "connection"), F.lit(""))), r"\s*,\s*")
    allowed = F.filter(newer, lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS) & ~F.array_contains(listed, F.lower(h["name"])))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per not-modified record of ``captures`` with the response it stands for.

    ``captures`` needs record_id (long), url, captured_at (timestamp), status
    (int) and headers (array of name and value).  Status 200 is a full
    response and 304 a revisit; other records are ignored.  Earlier means a
    strictly earlier time; among responses of one time the largest record_id
    is taken.  ``resolution`` is ``validated`` if an entity tag, or else a
    modification date, agrees; ``unvalidated`` if the revisit has neither;
    ``changed`` if they differ; and ``missing`` without an earlier response.
    The last two, as well as revisits without a time or address, have no ``refers_to`` and keep
    their own headers.  Null headers count as none.  Repeated rows each have a
    row; other columns are not returned.
    """
    none = F.array().cast("array<struct<name:string,value:string>>")
    headers = F.coalesce(F.transform("headers", lambda h: F.struct(h["name"].alias("name"), h["value"].alias("value"))), none)
    rows = captures.where("status in (200, 304)").select(
        canonical_url(F.col("url")).alias("address"), F.unix_micros("captured_at").alias("at"), "record_id", "url",
        "captured_at", "status", F.filter(headers, lambda h: h["name"].isNotNull()).alias("headers"),
    )
    response = F.when((F.col("status") == 200) & F.col("at").isNotNull() & (F.col("address") != ""), F.struct("at", "record_id", "headers"))
    ranged = written(
        rows.withColumn("response", response).repartitionByRange("address", "at").withColumn("task", F.spark_partition_id()),
        "captures",
    )
    lasts = ranged.where("response is not null").groupBy("address", "task").agg(F.max("response").alias("last"))
    tasks = ranged.select("address", "task").distinct().join(lasts, ["address", "task"], "left")
    before = Window.partitionBy("address").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = tasks.select("address", "task", F.max("last").over(before).alias("carried")).where("carried is not null")
    earlier = Window.partitionBy("address", "task").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = (
        ranged.withColumn("own", F.max("response").over(earlier))
        .where("status = 304 and at is not null")
        .join(carried, ["address", "task"], "left")
        .withColumn("found", F.coalesce("own", "carried"))
        .unionByName(ranged.where("status = 304 and at is null"), allowMissingColumns=True)
    )

    def tag(column: str) -> Column:
        return F.regexp_replace(header(F.col(column), "etag"), "^W/", "")

    def date(column: str) -> Column:
        return header(F.col(column), "last-modified")

    same = F.coalesce(tag("headers") == tag("found.headers"), date("headers") == date("found.headers"))
    silent = header(F.col("headers"), "etag").isNull() & date("headers").isNull()
    resolution = (
        F.when(F.col("found").isNull(), "missing").when(silent, "unvalidated").when(same, "validated").otherwise("changed")
    )
    resolved = revisits.withColumn("resolution", resolution)
    stands = F.col("resolution").isin("validated", "unvalidated")
    return resolved.select(
        "record_id", "url", "captured_at", "resolution",
        F.when(stands, F.col("found.record_id")).alias("refers_to"),
        F.when(stands, merged_headers(F.col("found.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
