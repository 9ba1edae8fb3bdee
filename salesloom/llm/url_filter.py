"""URL filtering against a list of any length.

A URL fits a listed address if its host is the listed one or a subdomain of it and
its path starts with the listed path. A blocked Bloom filter of all listed
addresses passes those that a URL may fit, and an exact hash join with the list
removes its false positives. The filter's size is bounded, so it can always be
broadcast; a longer list only makes it pass more.

Everything is built from column expressions, so it runs inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filter bits per listed address. Each address sets four of them, all in one 64-bit word.
BITS_PER_ADDRESS = 16
FOUR_BITS = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(h, {40 + 6 * k}) & 63 AS int))" for k in range(4))


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, with A-Z
    lowered; empty for null and without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashed(addresses: DataFrame, words: int) -> DataFrame:
    """``addresses`` with the filter word of column ``address`` and its bits there."""
    return (addresses.withColumn("h", F.xxhash64("address"))
            .withColumn("word", F.pmod("h", F.lit(words))).withColumn("bits", F.expr(FOUR_BITS)).drop("h"))


def may_be_listed(candidates: DataFrame, listed: DataFrame, max_words: int) -> DataFrame:
    """The rows of ``candidates`` whose ``address`` passes a blocked Bloom filter
    of ``listed``: all that are listed and a few others."""
    words = max(1, min(max_words, listed.count() * BITS_PER_ADDRESS // 64))
    filled = _hashed(listed, words).groupBy("word").agg(F.bit_or("bits").alias("held"))
    # At most max_words rows of two numbers.
    return (_hashed(candidates, words).join(F.broadcast(filled), "word")
            .where(F.col("held").bitwiseAND(F.col("bits")) == F.col("bits")).drop("word", "bits", "held"))


def filter_urls(
    pages: DataFrame, rules: DataFrame, unlisted: str = "allow", max_words: int = 1 << 18,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """The verdict of a list of addresses on every page.

    ``rules`` has columns rule, such as ``example.org/shop/``, and verdict. One row
    per page: page_id, host, path, rule (the longest that the URL fits, else null)
    and verdict (the rule's, else ``unlisted``). Of two equally long rules that fit,
    the one with the longer host counts; of a rule's differing verdicts, the last
    in alphabetical order. Rules without a host are ignored.

    Null URLs and those without ``://`` have an empty host and path and fit no
    rule. Repeated pages return as often as they occur.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    site = F.substring_index("address", "/", 1)
    listed = (
        rules.groupBy(F.col("rule").alias("address")).agg(F.max("verdict").alias("verdict")).where(site != "")
        .withColumn("labels", F.size(F.split(site, r"\."))).withColumn("chars", F.length("address") - F.length(site)))
    # Only prefixes as long as a listed one can be listed; there are few lengths.
    shapes = [F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars"))
              for s in listed.select("labels", "chars").distinct().collect()]
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(unlisted)})
    labels = F.split("host", r"\.")
    fitting = F.filter(F.array(*shapes), lambda s: (s["labels"] <= F.size(labels)) & (s["chars"] <= F.length("path")))
    prefixes = F.transform(fitting, lambda s: F.concat(
        F.array_join(F.slice(labels, -s["labels"], s["labels"]), "."), F.substring("path", F.lit(1), s["chars"])))
    candidates = urls.select("host", "path", F.explode(prefixes).alias("address"))
    found = (
        may_be_listed(candidates, listed.select("address"), max_words).join(listed, "address")
        .groupBy("host", "path").agg(F.max_by(
            F.struct("address", "verdict"), F.struct(F.length("address"), -F.col("chars"))).alias("found")))
    return urls.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.address").alias("rule"),
        F.coalesce("found.verdict", F.lit(unlisted)).alias("verdict"))
