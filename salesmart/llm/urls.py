"""Judging page addresses by rules and by a list of unwanted addresses.

Listed addresses are put into a Bloom filter of fixed size whose bits for one
address all lie in one block, so a page needs a single look-up.  Pages that the
filter lets through as possible hits are joined with the list itself, which
removes the filter's false positives.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 15  # of 8 words of 64 bits: 2 MB at most, whatever the length of the list
FILTER_WORDS = 8

#: (verdict, host, start of the path)
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to the path, in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for addresses that lead to the same page: without scheme, ``www.``, fragment, tracking
    parameters, ``.html`` and closing slash."""
    path = F.regexp_replace(url_path(url), r"(/|/index\.html?|\.html?)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_[^&=]*|ref)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), path,
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _block(url: str) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(FILTER_BLOCKS))


def _bit(url: str, word: int) -> Column:
    """The bit that an address sets in a word of its block."""
    place = F.pmod(F.shiftrightunsigned(F.xxhash64(F.lit("bits"), url), 6 * word), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def bloom_filter(listed: DataFrame, url: str) -> DataFrame:
    """One row per used block, with its words."""
    return listed.groupBy(_block(url).alias("block")).agg(
        *(F.bit_or(_bit(url, i)).alias(f"word_{i}") for i in range(FILTER_WORDS)))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host`` and path together, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages``.

    A fitting rule decides; otherwise an address is blocked if ``listed``
    (column ``url``) has it in any form, else allowed.  A null address or one
    without ``://`` has an empty host and path, fits no rule and is allowed.
    Repeated rows are judged alike; null and repeated list entries do no harm.
    """
    known = listed.where(url_host(F.col("url")) != "").select(canonical_url(F.col("url")).alias("address")).distinct()
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("address"))
    parts = parts.select("*", rule.alias("rule"), verdict.alias("by_rule"), _block("address").alias("block"))
    probed = parts.join(F.broadcast(bloom_filter(known, "address")), "block", "left")
    possible = F.lit(True)
    for i in range(FILTER_WORDS):
        possible = possible & (F.col(f"word_{i}").bitwiseAND(_bit("address", i)) != 0)
    probed = probed.withColumn("possible", F.coalesce(possible, F.lit(False)))
    hits = (probed.where("possible").join(known.withColumn("listed", F.lit(True)).hint("shuffle_hash"), "address", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))
    misses = probed.where("not possible").withColumn("listed", F.lit(False))
    return hits.unionByName(misses).select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
