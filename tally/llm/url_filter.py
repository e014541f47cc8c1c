"""URL filtering: host and path rules, then a list of unwanted URLs.

The list is held as a blocked Bloom filter, one 64-bit word per block. A page's
canonical URL picks one block and a few bits in it; only pages whose bits are all
set are joined with the list itself, which removes the false positives. Every
other page is settled by one look-up in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.lineage import cut

# (host, path, verdict): the rule holds for the host and its subdomains, for paths that start so.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# 2^17 words are 1 MB of filter: about 1 in 100 false hits at 800,000 listed URLs. A longer
# list only lets more pages through to the exact join.
BLOCKS = 1 << 17
PROBES = 5


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' if there is none."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and path without a closing slash or ``.html``, then the query
    without tracking parameters. Scheme and fragment are dropped. Null if there is no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_|ref=|$)")))
    bare = F.regexp_replace(host_of(url), r"^www\.", "")
    page = F.regexp_replace(path_of(url), r"(\.html?|/+)$", "")
    return F.when(
        host_of(url) != "",
        F.concat(bare, page, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")),
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for h, p, v in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def _block(canonical: Column) -> Column:
    return F.pmod(F.xxhash64(canonical), F.lit(BLOCKS))


def _mask(canonical: Column) -> Column:
    """The bits of a URL in its block, from a second hash."""
    other = F.xxhash64(canonical, F.lit("bits"))
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(other, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(PROBES)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def bloom_filter(listed: DataFrame) -> DataFrame:
    """``(block, word)`` for the canonical URLs in ``listed (canonical)``: ``BLOCKS`` rows at most."""
    return listed.groupBy(_block(F.col("canonical")).alias("block")).agg(F.bit_or(_mask(F.col("canonical"))).alias("word"))


def url_verdicts(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, listed)``, one row per page row.

    The longest fitting rule decides. Without one, a page is blocked if its
    canonical URL is among those of ``listed (url)``. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and is allowed.
    """
    urls = cut(listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical IS NOT NULL").distinct())
    judged = pages.select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        canonical_url(F.col("url")).alias("canonical"),
    ).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    # At most BLOCKS rows of two longs, whatever the length of the list.
    words = F.broadcast(bloom_filter(urls))
    probed = judged.withColumn("at", _block(F.col("canonical"))).join(words, F.col("at") == F.col("block"), "left")
    bits = _mask(F.col("canonical"))
    possible = F.coalesce(F.col("word").bitwiseAND(bits) == bits, F.lit(False))
    probed = probed.select("page_id", "host", "path", "match", "canonical", possible.alias("possible"))
    clear = probed.where(~F.col("possible")).withColumn("listed", F.lit(False))
    exact = urls.select(F.col("canonical").alias("hit"))
    checked = probed.where("possible").join(exact, F.col("canonical") == F.col("hit"), "left")
    checked = checked.withColumn("listed", F.col("hit").isNotNull()).drop("hit")
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return clear.unionByName(checked).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_list).alias("verdict"), "listed",
    )
