"""URL filtering by short rules and a long list of exact URLs.

Rules decide by host and path. URLs that no rule fits are blocked if they are
listed. The list can be far larger than memory, so it is first condensed into a
blocked Bloom filter of bounded size that every task holds. It passes all listed
URLs and few others, and only those go on to an exact hash join with the list.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is four 64-bit words, and a URL sets one bit in each.
WORDS = 4
#: URLs per block for which the filter is sized, and the most blocks it may
#: have (about 8 MB when sent out). A longer list lets more unlisted URLs pass
#: to the exact join; the result stays the same.
URLS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 17

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that name a visit, not a page.
_VISIT = r"[?&](?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """The URL without scheme, ``www.``, fragment, visit parameters and final
    slash; empty where it has no ``://``."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), _VISIT, "")
    query = F.regexp_replace(query, "^&", "?")  # the first parameter may be gone
    return F.coalesce(
        F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"/$", ""), query), F.lit("")
    )


def _bits(url: Column) -> list[Column]:
    h = F.xxhash64(url, F.lit("bits"))
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")) for i in range(WORDS)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """One row per block in use: ``block`` and its words ``w0`` to ``w3``."""
    bits = listed.select(F.pmod(F.xxhash64("url"), F.lit(blocks)).alias("block"), *[b.alias(f"b{i}") for i, b in enumerate(_bits(F.col("url")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"b{i}").alias(f"w{i}") for i in range(WORDS)])


def judge(pages: DataFrame, rules: list[Rule], listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict and listed for every row.

    The longest fitting rule decides; without one, the URL is blocked if its
    canonical form equals that of a URL in ``listed`` (first column), and else
    allowed. ``listed`` is null where a rule decided. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Repeated rows are judged
    alike, and an empty list blocks nothing."""
    known = listed.select(canonical(F.col(listed.columns[0])).alias("url")).where("url <> ''").distinct()
    blocks = max(1, min(MAX_BLOCKS, known.count() // URLS_PER_BLOCK + 1))

    def fits(rule: Rule) -> Column:
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        return host & F.col("path").startswith(rule.path)

    ordered = sorted(rules, key=lambda r: -len(r.text))
    first = lambda value: F.coalesce(*[F.when(fits(r), F.lit(value(r))) for r in ordered], F.lit(None).cast("string"))
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("url"))
    judged = parts.withColumn("rule", first(lambda r: r.text)).withColumn("verdict", first(lambda r: r.verdict))
    columns = ["page_id", "host", "path", "rule"]
    decided = judged.where("rule IS NOT NULL").select(*columns, "verdict", F.lit(None).cast("boolean").alias("listed"))

    block = F.pmod(F.xxhash64("url"), F.lit(blocks))
    passes = reduce(lambda a, b: a & b, [F.col(f"w{i}").bitwiseAND(b) != 0 for i, b in enumerate(_bits(F.col("url")))])
    sieved = (
        judged.where("rule IS NULL")
        .withColumn("block", block)
        .join(F.broadcast(bloom_filter(known, blocks)), "block", "left")
        .withColumn("possible", F.coalesce(passes, F.lit(False)))
    )
    cleared = sieved.where(~F.col("possible")).select(*columns, F.lit("allow").alias("verdict"), F.lit(False).alias("listed"))
    exact = (
        sieved.where("possible")
        .join(known.withColumn("listed", F.lit(True)).hint("shuffle_hash"), "url", "left")
        .select(*columns, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict"), F.coalesce("listed", F.lit(False)).alias("listed"))
    )
    return decided.union(cleared).union(exact)
