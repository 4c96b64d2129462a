"""Resolve "not modified" captures of a web crawl to the responses they stand for.

A revisit record has headers but no body. It stands for the latest full response captured
earlier under the same canonical URL, provided its validators agree with that response.
The stored headers are then updated with those that such an answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslabel.llm.common import stored

#: Headers that an answer "304 Not Modified" may update.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that do not choose the content.
TRACKING = r"^(utm_\w+|fbclid|gclid)(=|$)"


def canonical_url(url: str) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and
    closing slash, with the host in lower case and parameters sorted. Null for null."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    place, query = F.substring_index(bare, "?", 1), F.when(F.contains(bare, F.lit("?")), F.regexp_replace(bare, r"^[^?]*\?", ""))
    host = F.regexp_replace(F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), r":(80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_replace(place, "^[^/]*", ""), "/+$", "")
    wanted = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~F.rlike(x, F.lit(TRACKING))))
    return F.concat(host, path, F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(wanted, "&"))).otherwise(""))


def lower_names(headers: str) -> Column:
    """Headers with names in lower case, the first of each name; an empty map for null."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    names = F.transform(entries, lambda x: x["key"])
    return F.map_from_entries(F.filter(entries, lambda x, i: F.array_position(names, x["key"]) == i + 1))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured_at``, ``outcome``,
    ``response_id`` and ``headers``.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``), ``status``, ``headers`` (a map) and ``payload_digest``. A full response has
    kind response and status 200. Outcomes: ``resolved``; ``changed`` where the entity tag, or
    without one the date of last modification, or without both the digest differs from the
    latest earlier response's; ``no_response`` where there is none, or the URL or time is null.
    Responses captured at the same instant are not earlier; of several latest ones the
    largest record id counts. Headers of unresolved revisits stay as captured. Repeated
    records each count; other columns are neither read nor returned.

    Records are range-partitioned by URL and time, so one URL may fill many partitions. Each
    partition carries its responses forward, and the last one of a partition is handed on."""
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("canonical").isNotNull() & F.col("captured_at").isNotNull()
    order = ["canonical", "captured_at", "full", "record_id"]
    rows = (records.select("record_id", "url", "captured_at", "kind", "status", "payload_digest",
                           lower_names("headers").alias("headers"), canonical_url("url").alias("canonical"))
            .withColumn("full", F.coalesce(full, F.lit(False))).where("full or kind = 'revisit'")
            .repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    dealt = stored(rows.withColumn("row", F.monotonically_increasing_id()), "captures")
    response = F.when(F.col("full"), F.struct("canonical", "record_id", "headers", "payload_digest"))
    forward = Window.partitionBy("part", "canonical").orderBy(*order[1:], "row").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition that has a response.
    last = dealt.where("full").groupBy("part").agg(F.max_by(response, F.struct(*order, "row")).alias("last"))
    parts = dealt.select("part").distinct().join(last, "part", "left")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = parts.select("part", F.last("last", ignorenulls=True).over(earlier).alias("handed"))
    found = (dealt.withColumn("own", F.last(response, ignorenulls=True).over(forward)).where("kind = 'revisit'")
             .join(handed, "part")
             .withColumn("from", F.coalesce("own", F.when(F.col("handed.canonical") == F.col("canonical"), F.col("handed"))))
             .withColumn("from", F.when(F.col("captured_at").isNotNull(), F.col("from"))))
    value = lambda name, where="": F.try_element_at(F.col(f"{where}headers"), F.lit(name))
    tag = lambda where="": F.regexp_replace(value("etag", where), "^W/", "")
    agrees = (F.when(tag().isNotNull(), tag() == tag("from."))
              .when(value("last-modified").isNotNull(), value("last-modified") == value("last-modified", "from."))
              .when(F.col("payload_digest").isNotNull(), F.col("payload_digest") == F.col("from.payload_digest"))
              .otherwise(True))
    outcome = (F.when(F.col("from").isNull(), "no_response").when(F.coalesce(agrees, F.lit(False)), "resolved").otherwise("changed"))
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED))
    kept = F.map_filter("from.headers", lambda name, _: ~F.map_contains_key(updates, name))
    done = found.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return done.select("record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("from.record_id")).alias("response_id"),
                       F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"))
