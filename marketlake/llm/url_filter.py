"""Judge urls by listed hosts and paths: a blocked Bloom filter, then an exact join.

A list entry is a canonical url without scheme: a host, which stands for its subdomains
too, and the start of a path.  Each url is looked up under every host suffix and path
prefix that an entry could have.  A Bloom filter split into small blocks, one of which
answers for a key, lets the few possible hits through; an exact hash join with the list
then removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import attach, lower_ascii, save

ENTRIES_PER_BLOCK = 16          # at 256 bits a block: 16 bits an entry
MOST_BLOCKS = 1 << 18           # bounds the broadcast; a longer list only has more false positives
PROBES = 6
WORDS = ("w0", "w1", "w2", "w3")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _signature(host: Column, path: Column, blocks: int) -> list[Column]:
    """The block that answers for a key, and the bits it sets in the block's four longs."""
    key = F.xxhash64(host, path)
    spots = F.xxhash64(key)
    spot = [F.shiftrightunsigned(spots, 8 * i).bitwiseAND(F.lit(255)).cast("int") for i in range(PROBES)]
    one = F.lit(1).cast("long")
    words = []
    for w, name in enumerate(WORDS):
        bits = F.lit(0).cast("long")
        for s in spot:
            bit = F.call_function("shiftleft", one, F.shiftright(s, 2))
            bits = bits.bitwiseOR(F.when(s.bitwiseAND(F.lit(3)) == w, bit).otherwise(F.lit(0).cast("long")))
        words.append(bits.alias(name))
    return [F.pmod(key, F.lit(blocks)).alias("block"), *words]


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``listed`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  The
    longest entry that fits decides, and ``block`` between equal ones; a url that no entry
    fits, also a null one, has a null rule and the ``default`` verdict.  Rows that repeat
    are all judged.  Columns of ``pages`` with one of the four names are replaced.
    """
    listed = save(listed.groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "listed-urls")
    blocks = min(MOST_BLOCKS, listed.count() // ENTRIES_PER_BLOCK + 1)
    lengths = [r[0] for r in listed.select(F.length("path")).distinct().collect()]  # as many as a url is long
    sets = listed.select(*_signature(F.col("host"), F.col("path"), blocks))
    bloom = sets.groupBy("block").agg(*[F.bit_or(w).alias(f"has_{w}") for w in WORDS])

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("_url", F.struct("host", "path"))
    urls = judged.filter("host <> ''").groupBy("_url").agg(F.count(F.lit(1)).alias("_rows"))
    labels = F.split("_url.host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>"),
                        lambda n: n <= F.length("_url.path"))
    looked_up = (
        urls.select("*", F.explode(suffixes).alias("host"))
        .select("*", F.explode(F.transform(prefixes, lambda n: F.substring(F.col("_url.path"), F.lit(1), n)))
                .alias("path"))
        .select("*", *_signature(F.col("host"), F.col("path"), blocks))
    )
    all_set = F.lit(True)
    for w in WORDS:
        all_set = all_set & (F.col(w).bitwiseAND(F.col(f"has_{w}")) == F.col(w))
    possible = looked_up.join(F.broadcast(bloom), "block").filter(all_set).select("_url", "_rows", "host", "path")
    order = F.struct(F.length("host") + F.length("path"), F.length("host"), "verdict", "host", "path")
    hits = possible.join(listed, ["host", "path"]).groupBy("_url", "_rows").agg(F.max(order).alias("best"))
    found = hits.select("_url", "_rows", F.concat("best.host", "best.path").alias("rule"),
                        F.col("best.verdict").alias("verdict"))
    return (
        attach(judged, save(found, "url-hits"), "_url", "_rows")
        .select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )
