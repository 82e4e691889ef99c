"""URL filtering with host rules and a list of blocked URLs.

Rules decide first. Every other URL is looked up in the list: a blocked Bloom filter of the listed
canonical URLs, small enough to send to every executor, lets most URLs pass at once; the possible
hits then meet the list itself in an exact join, which removes the filter's false positives.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.llm.common import free_name, stored

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 16
# Query parameters that say where a visitor came from, not which page is shown.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


class Rule(NamedTuple):
    """Blocks or allows a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def url_host(url: Column) -> Column:
    """Host in ASCII lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty for null and for text without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, fragment, final slash or tracking parameters; sorted parameters."""
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _bits(key: Column) -> list[Column]:
    """One bit in each of a block's 32-bit words, drawn from a second hash of the key."""
    spread = F.xxhash64(F.lit("bits"), key)
    five = F.lit(31).cast("long")
    places = [F.shiftright(spread, 5 * i).bitwiseAND(five).cast("int") for i in range(WORDS_PER_BLOCK)]
    return [F.call_function("shiftleft", F.lit(1), place) for place in places]


def build_filter(listed: DataFrame, max_blocks: int = 1 << 17) -> tuple[DataFrame, int]:
    """Filter rows ``block, w0..w7`` for the column ``listed_url``, and the number of blocks.

    Never more than ``max_blocks`` rows: for a longer list the filter gets fuller, and more
    candidates go to the exact join.
    """
    blocks = min(max_blocks, 1 << max(0, (listed.count() // KEYS_PER_BLOCK).bit_length()))
    key = F.col("listed_url")
    rows = listed.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"),
                         *[b.alias(f"w{i}") for i, b in enumerate(_bits(key))])
    words = [F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS_PER_BLOCK)]
    return rows.groupBy("block").agg(*words), blocks


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest fitting rule wins. Without one, ``rule`` is null and a URL is blocked when its
    canonical form is that of a URL in ``listed`` (column ``url``). Null, empty and schemeless URLs have an
    empty host and path and are allowed. Repeated rows are each judged; an empty table gives an
    empty result. Columns of ``pages`` that have the names added here are replaced.
    """
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select(*keep, host.alias("host"), path.alias("path"))
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        fitting = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fitting)
    key, by_rule = free_name(pages, "canonical"), free_name(pages, "by_rule")
    judged = judged.withColumns({by_rule: fitting, key: canonical_url(F.col("url"))})

    urls = listed.select(canonical_url(F.col("url")).alias("listed_url")).where(F.col("listed_url") != "").distinct()
    urls = stored(urls, "listed-urls")
    blocks_of, blocks = build_filter(urls)
    block = F.pmod(F.xxhash64(key), F.lit(blocks))
    hit = F.col("block").isNotNull()
    for i, bit in enumerate(_bits(F.col(key))):
        hit = hit & (F.col(f"f.w{i}").bitwiseAND(bit) != 0)
    tested = judged.alias("p").join(F.broadcast(blocks_of).alias("f"), block == F.col("f.block"), "left")
    possible = F.col(f"p.{by_rule}").isNull() & F.coalesce(hit, F.lit(False))
    added = [f"p.{c}" for c in (*keep, "host", "path")]
    rule, verdict = F.col(f"p.{by_rule}.rule").alias("rule"), F.col(f"p.{by_rule}.verdict")
    passed = tested.where(~possible).select(*added, rule, F.coalesce(verdict, F.lit("allow")).alias("verdict"))
    met = tested.where(possible).select("p.*").alias("p").join(urls.alias("u"), F.col(f"p.{key}") == F.col("u.listed_url"), "left")
    confirmed = F.when(F.col("u.listed_url").isNotNull(), "block").otherwise("allow").alias("verdict")
    return passed.unionByName(met.select(*added, rule, confirmed))
