"""Judge page URLs by rules and by a Bloom filter cascade of listed hosts.

The first filter encodes the listed hosts.  Some other hosts of the corpus
pass it by chance; the second filter encodes those, the third the listed hosts
that pass the second by chance, and so on until nobody passes by chance.
Built over every host of the corpus, the cascade answers exactly for each of
them, in about two bytes a listed host and without a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.session import configure_session, new_work_dir, persist_table
from canvass.sources.tables import scan_table

# (host, path, verdict); a rule covers the host, its subdomains, and all longer paths.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Words in host names of advertising, gambling, pharmacy, adult and spam sites.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

BITS_PER_KEY = 10
PROBES = 7
# 256 MB of filters at most are sent to the executors; larger lists are joined.
MAX_LISTED = 200_000_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: null or no ``://`` gives two empty strings."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _probes(keys: np.ndarray, size: int) -> np.ndarray:
    """Bit positions of 64-bit key hashes: one row per key."""
    keys = keys.view(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    spread = keys[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)[None, :]
    spread = (spread ^ (spread >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((spread ^ (spread >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = _probes(keys, len(bits) * 64)
    return ((bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1).all(axis=1)


def cascade_says(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that it fails decides."""
    answer = np.full(len(keys), len(levels) % 2 == 1)
    open_keys = np.arange(len(keys))
    for level, bits in enumerate(levels):
        passed = _passes(bits, keys[open_keys])
        answer[open_keys[~passed]] = level % 2 == 1
        open_keys = open_keys[passed]
    return answer


def _filter_of(keys: DataFrame, count: int) -> np.ndarray:
    """One Bloom filter; tasks send words of set bits, combined before the shuffle."""
    size = max(1, -(-count * BITS_PER_KEY // 64)) * 64

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            at = _probes(f["key"].to_numpy(np.int64), size).ravel()
            bits = (np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64)
            yield pd.DataFrame({"word": at >> 6, "bits": bits})

    rows = keys.mapInPandas(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def build_cascade(universe: DataFrame, work_dir: str) -> list[np.ndarray]:
    """Filters that tell ``listed`` for every ``key`` of ``universe (key long, listed boolean)``."""
    spark = universe.sparkSession
    levels: list[np.ndarray] = []
    inside, outside = universe.where("listed").select("key"), universe.where("NOT listed").select("key")
    count = inside.count()
    while count:
        levels.append(_filter_of(inside, count))
        bits = spark.sparkContext.broadcast(levels[-1])

        def passing(frames: Iterator[pd.DataFrame], bits=bits) -> Iterator[pd.DataFrame]:
            for f in frames:
                yield f[_passes(bits.value, f["key"].to_numpy(np.int64))]

        fooled = persist_table(outside.mapInPandas(passing, "key long"), f"{work_dir}/level-{len(levels)}")
        inside, outside = fooled, inside
        count = inside.count()
    return levels


def judge_urls(pages: DataFrame, listed: Column, rules=RULES) -> DataFrame:
    """Verdict for every page: the longest fitting rule's, else ``block`` for listed hosts.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.
    ``listed`` is a condition on the column ``host``; it is evaluated once per
    distinct host.  One row per input row: ``page_id, host, path, rule,
    verdict``.  A null url, or one without ``://``, has an empty host, which
    no rule fits; it is allowed unless listed.
    """
    spark = configure_session(pages.sparkSession)
    work_dir = new_work_dir(spark, "url-filter")
    split = pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("_url"))
    host, path = url_parts(F.col("_url"))
    split = split.select("page_id", host.alias("host"), path.alias("path"))
    key = F.xxhash64("host")
    # Two hosts with one 64-bit hash would share an answer: of a billion hosts, some 3 pairs in 100 corpora.
    universe = persist_table(
        split.select("host").distinct().select(key.alias("key"), F.coalesce(listed, F.lit(False)).alias("listed")),
        f"{work_dir}/hosts")
    ordered = sorted(rules, key=lambda r: (-len(r[0]) - len(r[1]), -len(r[0])))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in reversed(ordered):
        fits = ((F.col("host") == rule_host) | F.col("host").endswith("." + rule_host)) & F.col("path").startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    ruled = split.select("*", rule.alias("rule"), verdict.alias("_ruled"), key.alias("_key"))
    if universe.where("listed").count() <= MAX_LISTED:
        levels = spark.sparkContext.broadcast(build_cascade(universe, work_dir))

        @F.pandas_udf("boolean")
        def is_listed(keys: pd.Series) -> pd.Series:
            return pd.Series(cascade_says(levels.value, keys.to_numpy(np.int64)))

        judged = ruled.withColumn("_listed", is_listed("_key"))
    else:
        judged = ruled.join(universe.select(F.col("key").alias("_key"), F.col("listed").alias("_listed")), "_key")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "_ruled", F.when(F.col("_listed"), "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages; hosts with a word of ``LISTED_WORDS`` in their name are listed."""
    pages = scan_table(spark, f"{data_dir.rstrip('/')}/pages.parquet")
    return judge_urls(pages, F.col("host").rlike(rf"(^|[.-])({'|'.join(LISTED_WORDS)})([.-]|$)"))
