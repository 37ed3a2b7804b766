"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and the start of a path and covers the host's subdomains.
Each distinct URL is expanded into its host suffixes and path directories; a
short hash prefix of every expression joins the rules by equality, the full
digest and the rule's whole path confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.llm.rows import ROW, packed, unpacked

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"

# Hex digits of the digest that the join compares first (32 bits).
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def host_suffixes(host: Column, longest: int) -> Column:
    """The host and its parent domains of at most ``longest`` labels."""
    labels = F.split(host, "\\.")
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )


def path_directories(path: Column, deepest: int) -> Column:
    """The empty path and each start of ``path`` that ends in ``/``, at most ``deepest`` of these."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(deepest))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` holds ``host``, ``path`` and ``verdict``.  A rule fits when the
    URL's host is the rule's or a subdomain of it and the URL's path starts
    with the rule's.  Of several the one with the longest text wins, then the
    longer host, then ``block``.  ``rule`` is that text, or null where none
    fits and ``default`` holds.  A null URL, or one without ``://``, has an
    empty host and path.  Earlier columns of these four names are replaced;
    repeated URLs are judged once and every row is kept.
    """
    rule_path = F.coalesce(F.col("path"), F.lit(""))
    patterns = rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull()).select(
        F.translate("host", UPPER, UPPER.lower()).alias("_rhost"),
        rule_path.alias("_rpath"),
        F.col("verdict").alias("_rverdict"),
        F.regexp_extract(rule_path, "(?s)^(.*/)?", 1).alias("_rdir"),
    )
    digest = F.sha2(F.concat("_rhost", F.lit("\n"), "_rdir"), 256)
    patterns = patterns.select(
        "*", digest.alias("_rdigest"), F.substring(digest, 1, SHORT_DIGITS).alias("_rshort")
    )
    # No rule can match beyond its own depth, so URLs are expanded no further.
    labels, depth = patterns.agg(
        F.max(F.size(F.split("_rhost", "\\."))), F.max(F.size(F.split("_rdir", "/")) - 1)
    ).first()

    rows = df.select(
        packed(df, ["host", "path", "rule", "verdict"]),
        url_host(F.col(f"`{url}`")).alias("host"),
        url_path(F.col(f"`{url}`")).alias("path"),
    )
    expressions = (
        rows.select(F.col("host").alias("_host"), F.col("path").alias("_path"))
        .distinct()
        .select("*", F.explode(host_suffixes(F.col("_host"), labels or 0)).alias("_suffix"))
        .select("*", F.explode(path_directories(F.col("_path"), depth or 0)).alias("_dir"))
        .select("_host", "_path", F.sha2(F.concat("_suffix", F.lit("\n"), "_dir"), 256).alias("_digest"))
    )
    fits = (
        (F.substring("_digest", 1, SHORT_DIGITS) == F.col("_rshort"))
        & (F.col("_digest") == F.col("_rdigest"))
        & F.startswith("_path", "_rpath")
    )
    text = F.concat("_rhost", "_rpath")
    best = (
        expressions.join(patterns, fits)
        .groupBy("_host", "_path")
        .agg(
            F.max(
                F.struct(
                    F.length(text), F.length("_rhost"), F.col("_rverdict") == "block", "_rverdict", text.alias("rule")
                )
            ).alias("_best")
        )
    )
    judged = rows.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return unpacked(
        judged,
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.coalesce(F.col("_best._rverdict"), F.lit(default)).alias("verdict"),
    )
