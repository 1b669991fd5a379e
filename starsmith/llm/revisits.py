"""Resolving not-modified captures of a web crawl.

A crawler that gets the answer "304 Not Modified" stores a revisit record
without a body.  ``resolve_revisits`` finds the latest earlier full response of
the same page, checks that it is the version the server meant, and merges the
headers of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.common import staged

# Headers that describe the stored body, which a revisit must not change.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]
# Query parameters that track a visitor and do not select a page.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|gclid|fbclid)=[^&]*(&|$)"


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a closing
    slash are dropped, and the host is in lower case.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?i:www\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r":(80|443)$", ""))
    rest = F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), TRACKING, "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(rest, r"[?&]+$", ""), r"/+$", ""))


def _named(headers: Column) -> Column:
    """Headers with names in lower case; the last one of a name holds."""
    entries = F.transform(F.map_entries(headers), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    last = F.filter(entries, lambda h, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == h["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def _header(headers: str, name: str) -> Column:
    return F.try_element_at(F.col(headers), F.lit(name))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit with the response it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status`` and ``headers``
    (a map); other columns are ignored.  Status 304 marks a revisit and 200 a full
    response; records of any other status are no candidates.  ``resolution`` is
    ``resolved``, ``changed`` (the latest response has another validator) or
    ``missing`` (there is no earlier response, or url or time is null).
    ``response_id`` and the merged ``headers`` are given where resolved.  Entity
    tags decide, or else the date last modified; a revisit without either is
    trusted.  Of responses captured at once the greatest ``record_id`` counts, and
    repeated revisits each keep their row.
    """
    records = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", canonical_url(F.col("url")).alias("page"), "captured_at",
        (F.col("status") == 200).alias("full"), _named(F.col("headers")).alias("headers"))
    # A page may have any share of the records, so partitions are cut by page and time.
    # At one time revisits come first, as only earlier responses count.
    ordered = records.repartitionByRange("page", "captured_at", "full", "record_id").withColumn("part", F.spark_partition_id())
    ordered = staged(ordered, "captures")
    usable = F.col("full") & F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(usable, F.struct("record_id", "headers"))
    earlier = Window.partitionBy("part", "page").orderBy("captured_at", "full", "record_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # The last response of each page in the partitions before, one row per page and partition.
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by(response, F.when(usable, F.struct("captured_at", "record_id")))
    carried = ordered.groupBy("part", "page").agg(latest.alias("latest")).select(
        F.col("part").alias("in_part"), F.col("page").alias("of_page"),
        F.last("latest", ignorenulls=True).over(before).alias("carried")).where("carried is not null")
    revisits = ordered.withColumn("found", F.last(response, ignorenulls=True).over(earlier)).where(~F.col("full"))
    revisits = revisits.join(carried, (F.col("part") == F.col("in_part")) & (F.col("page") == F.col("of_page")), "left")
    known = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    revisits = revisits.withColumn("found", F.when(known, F.coalesce("found", "carried")))
    revisits = revisits.withColumn("stored", F.col("found.headers"))

    def tag(headers: str) -> Column:
        return F.regexp_replace(_header(headers, "etag"), "^W/", "")

    same = F.coalesce(tag("headers") == tag("stored"),
                      _header("headers", "last-modified") == _header("stored", "last-modified"), F.lit(True))
    resolution = F.when(F.col("found").isNull(), "missing").when(same, "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(BODY_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    resolved = F.col("resolution") == "resolved"
    return revisits.withColumn("resolution", resolution).select(
        "record_id", "url", "captured_at", "resolution", F.when(resolved, F.col("found.record_id")).alias("response_id"),
        F.when(resolved, merged).alias("headers"))
