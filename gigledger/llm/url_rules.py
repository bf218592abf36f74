"""Allow and block rules for URLs, looked up by hash like a safe-browsing list.

A URL is expanded into every combination of a suffix of its host and a prefix of its
path that a rule could name.  The combinations meet the rules in an equality join on
short hash prefixes; full digests confirm the match and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join compares.
SHORT = 8


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, most: int) -> Column:
    """The last 1, 2, ... ``most`` labels of a host."""
    labels = F.split(host, r"\.")
    count = F.least(F.size(labels), F.lit(most))
    return F.transform(F.sequence(F.lit(1), count), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def path_prefixes(path: Column, most: int) -> Column:
    """The beginnings of a path that end in its 1st, 2nd, ... ``most``-th slash."""
    parts = F.split(path, "/")
    count = F.least(F.size(parts) - 1, F.lit(most))
    return F.when(count > 0, F.transform(
        F.sequence(F.lit(1), count), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))


def digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict for the column ``url``.

    ``rules`` has host, path and verdict; a path starts and ends with a slash, else
    the job raises.  A rule fits its host and all subdomains if the URL's path starts
    with the rule's path.  The longest fitting rule wins (by host and path together,
    then by host; among equal rules ``block`` beats ``allow``).  A URL without a rule
    gets a null rule and ``default``.  A null URL or one without ``://`` has an empty
    host and path and fits no rule.  Every input row stays, repeats included; input
    columns named like the four new ones are replaced.

    Expansion goes as deep as the deepest rule, which loses nothing.  Each distinct
    host and path is judged once, so a very frequent one costs no more than others.
    """
    slashed = F.col("path").startswith("/") & F.col("path").endswith("/")
    listed = rules.filter("host is not null and path is not null").select(
        _lower(F.col("host")).alias("rule_host"),
        F.when(slashed, F.col("path")).otherwise(F.raise_error(F.lit("a rule's path must start and end with /"))).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"))
    listed = listed.withColumn("full", digest(F.concat("rule_host", "rule_path"))).withColumn("short", F.substring("full", 1, SHORT))
    deepest = listed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()

    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    places = parsed.select("host", "path").filter("host != '' and path != ''").distinct()
    expanded = (
        places
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"), deepest[0] or 0)))
        .withColumn("prefix", F.explode(path_prefixes(F.col("path"), deepest[1] or 0)))
        .withColumn("digest", digest(F.concat("suffix", "prefix")))
    ) if deepest[0] else places.limit(0).withColumn("digest", F.lit(""))
    fits = expanded.join(listed, (F.substring("digest", 1, SHORT) == F.col("short")) & (F.col("digest") == F.col("full")))
    rule = F.concat("rule_host", "rule_path")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        F.length(rule), F.length("rule_host"), F.col("rule_verdict"), rule.alias("rule"))).alias("best"))
    found = best.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict"))
    return parsed.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
