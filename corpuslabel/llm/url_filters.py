"""Judge URLs by a list of host and path rules.

A URL is expanded into expressions, every suffix of its host with every prefix of its
path that has the length of some rule's path. Expressions meet rules on a 32-bit hash
prefix; the full digests then confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: str) -> tuple:
    """Host and path columns of the column named ``url``. The host reaches from the first
    ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path from there to
    ``?``, ``#`` or the end. Both are empty for null or a URL without ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.substring_index(F.substring_index(F.substring_index(rest, "/", 1), "?", 1), "#", 1), UPPER, LOWER)
    before = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    return host, F.coalesce(before.substr(F.length(host) + 1, F.length(before)), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", id_column: str = "page_id",
               default: str = "allow") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict`` (allow or
    block). A rule fits its host and all subdomains where the URL's path starts with the
    rule's. The longest rule wins, then the longer host, then block over allow. Where none
    fits, ``rule`` is null and ``verdict`` the default. Rules with a null are left out.
    Repeated pages each keep their row; other columns are neither read nor returned."""
    full = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                        F.lower("verdict").alias("rule_verdict")).dropna().distinct()
    digest = lambda host, path: F.unhex(F.sha2(F.concat(host, F.lit("\n"), path), 256))
    full = (full.withColumn("digest", digest(F.col("rule_host"), F.col("rule_path")))
            .withColumn("short", F.substring("digest", 1, 4)))
    # Bounded by the longest host and path that a rule has, not by the number of rules.
    shape = full.agg(F.max(F.size(F.split("rule_host", "[.]"))), F.collect_set(F.length("rule_path"))).first()
    labels, lengths = shape[0] or 0, sorted(shape[1] or [])
    host, path = split_url(url_column)
    urls = (pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
            .withColumn("row", F.monotonically_increasing_id()))
    suffixes = F.expr(f"transform(sequence(1, least(greatest({labels}, 1), size(split(host, '[.]')))), "
                      "n -> substring_index(host, '.', -n))")
    prefixes = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(
        prefixes, lambda n: digest(h, F.substring("path", F.lit(1), n)))))
    # The null beside the expressions keeps the row of a URL that no rule fits.
    spread = (urls.withColumn("expression", F.explode(F.concat(F.array(F.lit(None).cast("binary")), expressions)))
              .withColumn("start", F.substring("expression", 1, 4)))
    hits = spread.join(full, F.col("start") == F.col("short"), "left")
    # Compared here and not in a filter, which Spark would turn into a key of the join.
    order = F.when(F.col("expression") == F.col("digest"), F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")))
    best = (hits.where("expression is null or digest is not null")
            .groupBy("row", "id", "host", "path").agg(F.max(order).alias("best")))
    return best.select(F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
