"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix
expressions.

A URL is expanded into the expressions that could name it in a rule: its host and
parent domains, each with openings of its path. They meet the rules in an equi-join on
the first four bytes of their digests; whole digests then confirm a match, and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: str) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: str) -> Column:
    """From after the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", id_column: str = "page_id",
               default: str = "allow") -> DataFrame:
    """One row per page: its identifier, host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The rule longest in
    characters wins, of equally long ones that with the longer host, then ``block``
    before ``allow``. Pages that no rule fits get a null rule and the ``default``
    verdict, as do all pages when there are no rules. Null URLs have an empty host and
    path. Repeated rows are judged each on its own; other columns are ignored.
    """
    rules = rules.select(F.translate("host", CAPITALS, CAPITALS.lower()).alias("rule_host"),
                         F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")) \
        .where("rule_host is not null")
    # How many labels and characters rules have bounds the expressions of a URL.
    shapes = rules.agg(
        F.sort_array(F.collect_set(F.size(F.split("rule_host", r"\.")))).alias("labels"),
        F.sort_array(F.collect_set(F.length("rule_path"))).alias("lengths")).first()
    labels, lengths = (F.array(*map(F.lit, x)).cast("array<int>") for x in shapes)
    parsed = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                          url_host(url).alias("host"), url_path(url).alias("path"))
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.filter(labels, lambda n: n <= F.size(parts)),
                           lambda n: F.array_join(F.slice(parts, -n, n), "."))
    openings = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(openings, lambda p: _digest(h, p))))
    asked = parsed.select("*", F.explode_outer(expressions).alias("digest")) \
        .withColumn("short", F.substring("digest", 1, 8))
    known = rules.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path"))) \
        .withColumn("rule_short", F.substring("rule_digest", 1, 8))
    order = F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"),
                     F.col("rule_verdict"), F.concat("rule_host", "rule_path").alias("rule"))
    met = asked.join(known, F.col("short") == F.col("rule_short"), "left") \
        .withColumn("fit", F.when(F.col("digest") == F.col("rule_digest"), order))
    best = met.groupBy("row", "id", "host", "path").agg(F.max("fit").alias("fit"))
    return best.select(F.col("id").alias(id_column), "host", "path", F.col("fit.rule").alias("rule"),
                       F.coalesce("fit.rule_verdict", F.lit(default)).alias("verdict"))
