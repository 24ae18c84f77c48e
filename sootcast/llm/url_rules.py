"""Allow and block URLs by host and path rules.

Every distinct host and path is expanded into the expressions that could be a rule: each
suffix of the host in whole labels with each beginning of the path that is as long as
some rule's path. Expressions meet rules in an equi-join on the first four bytes of
their SHA-256 digest; full digests confirm, and of the rules that fit the longest wins.

A null URL or one without "://" has an empty host and path. No rule fits an empty host,
and a URL that no rule fits gets the default verdict. Repeated rows are judged each;
repeated rules count once, and of equal rules with different verdicts block wins. Rules
with a null host or path are ignored. An empty table gives an empty result. Other
columns are kept, but for those with a result's name, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?", "#" or the end, in lower case for A-Z."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def expressions(pairs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Rows of ``host`` and ``path`` with every ``rule_host`` and ``rule_path`` that could fit.

    ``lengths`` has one row with the array ``lengths`` of the rules' distinct path lengths.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    pairs = pairs.where("host <> ''").withColumn("rule_host", F.explode(F.array_distinct(suffixes)))
    fitting = F.filter("lengths", lambda n: n <= F.length("path"))
    return pairs.crossJoin(F.broadcast(lengths)).withColumn("n", F.explode(fitting)).select(
        "host", "path", "rule_host", F.substring("path", F.lit(1), F.col("n")).alias("rule_path"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the rule that won, or null) and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("rule_verdict"))
    digest = _digest(F.col("host"), F.col("path"))
    hashed = rules.select(F.substring(digest, 1, 8).alias("prefix"), digest.alias("rule_digest"), "rule_verdict")
    # one row whatever the number of rules; its array is no longer than the longest rule's path
    lengths = rules.agg(F.collect_set(F.length("path")).alias("lengths"))

    url = F.col(url_column)
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(url), "path": path_of(url)})
    found = expressions(judged.select("host", "path").distinct(), lengths)
    digest = _digest(F.col("rule_host"), F.col("rule_path"))
    found = found.withColumns({"digest": digest, "prefix": F.substring(digest, 1, 8)}).join(hashed, "prefix").where("digest = rule_digest")
    text = F.concat("rule_host", "rule_path")
    winner = F.max(F.struct(F.length(text).alias("n"), F.length("rule_host").alias("hosts"), text.alias("rule"), F.col("rule_verdict").alias("verdict")))
    winners = found.groupBy("host", "path").agg(winner.alias("w")).select("host", "path", "w.rule", "w.verdict")
    judged = judged.join(winners, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return judged.select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")
