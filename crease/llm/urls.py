"""Allow and block rules for URLs, looked up without joins.

A rule names a host and a path.  It fits URLs of that host and its subdomains
whose path begins with the rule's, and the longest rule that fits decides.  So
each URL has a few keys, one for each way to shorten it to the form of a rule,
and the question is which of them are listed.

A cascade of Bloom filters answers it exactly.  The first filter encodes the
listed keys.  Some keys of the corpus pass it by mistake; the second encodes
those, the third the listed keys that pass the second, and so on until nothing
passes by mistake.  As all keys of the corpus took part, no URL of it is judged
wrongly.  The first filter has as many bits per rule as the logarithm of the
number of keys asks, so that mistakes are about as many as rules: the filters
that tasks get grow with the rules, not with the corpus.  The rules may number
up to ``MOST_RULES``.

A URL's host is what stands between the first ``://`` and the next ``/``, ``?``,
``#`` or the end, with A-Z as a-z; its path goes on from there to ``?`` or ``#``.
Both are empty for a null URL and one without ``://``.  URLs that no rule fits are
allowed.  Of rules as long as each other the one with the longer host decides, of equal ones block.  Repeated rows
are judged each; an empty table or no rules are fine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from crease.llm.storage import stored
from crease.llm.text import mix

MOST_RULES = 1 << 26
LEAST_BITS_PER_KEY = 8
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class Filter:
    """A Bloom filter over 64-bit hashes."""

    bits: np.ndarray
    probes: int

    @classmethod
    def of(cls, hashes: np.ndarray, bits_per_key: int) -> Filter:
        found = cls(np.zeros(max(8, -(-len(hashes) * bits_per_key // 8)), np.uint8), max(1, round(bits_per_key * math.log(2))))
        for place in found.places(hashes):
            np.bitwise_or.at(found.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        return found

    def places(self, hashes: np.ndarray) -> list[np.ndarray]:
        return [mix(hashes + np.uint64(i)) % np.uint64(8 * len(self.bits)) for i in range(self.probes)]

    def has(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), bool)
        for place in self.places(hashes):
            out &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def hashed(key: Column, level: int) -> Column:
    """The hash of a key for one level; levels are independent, so keys that collide in one part in another."""
    return F.xxhash64(F.lit(level), key)


def build_cascade(listed: DataFrame, corpus: DataFrame, corpus_size: int) -> list[Filter]:
    """Filters that tell listed keys from the others of a corpus of at most so many keys."""
    filters: list[Filter] = []
    encoded, others, size = listed, corpus, corpus_size
    while True:
        level = len(filters)
        hashes = encoded.select(hashed(F.col("key"), level).alias("h")).limit(MOST_RULES + 1).toArrow()["h"].to_numpy()
        if len(hashes) > MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        if not len(hashes):
            return filters
        bits = max(LEAST_BITS_PER_KEY, math.ceil(math.log2(max(1, size / len(hashes))) / math.log(2)))
        filters.append(Filter.of(hashes.view(np.uint64), bits))
        passed = others.filter(passes(filters[-1])(hashed(F.col("key"), level))).distinct()
        if not level:
            passed = passed.join(listed, "key", "left_anti")
        encoded, others, size = stored(passed, "passed-keys"), encoded, len(hashes)


def passes(bloom: Filter):
    @F.pandas_udf(BooleanType())
    def has(hashes: pd.Series) -> pd.Series:
        return pd.Series(bloom.has(hashes.to_numpy().view(np.uint64)))
    return has


def is_listed(filters: list[Filter], hashes: np.ndarray) -> np.ndarray:
    """Whether keys, given by a column of hashes per level, are listed: the first filter that lacks a key tells."""
    listed, open_ = np.full(len(hashes), len(filters) % 2 == 1), np.ones(len(hashes), bool)
    for level, bloom in enumerate(filters):
        rest = np.flatnonzero(open_)
        out = rest[~bloom.has(hashes[rest, level])]
        listed[out], open_[out] = level % 2 == 1, False
    return listed


FOUND = StructType([StructField("at", IntegerType()), StructField("blocked", BooleanType())])


def first_listed(all_rules: list[Filter], blocked: list[Filter]):
    """The place of the first listed key of each row, from 1, or 0; and whether it is blocked."""
    levels = max(1, len(all_rules), len(blocked))

    @F.pandas_udf(FOUND)
    def look_up(hashes: pd.Series) -> pd.DataFrame:
        sizes = np.array([len(x) for x in hashes], np.int64) // levels
        keys = np.concatenate([np.zeros(0, np.int64), *hashes]).astype(np.int64).view(np.uint64).reshape(-1, levels)
        hits = np.flatnonzero(is_listed(all_rules, keys))
        row = np.repeat(np.arange(len(sizes)), sizes)[hits]
        rows, first = np.unique(row, return_index=True)
        at, is_blocked = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), bool)
        at[rows] = hits[first] - (np.cumsum(sizes) - sizes)[rows] + 1
        is_blocked[rows] = is_listed(blocked, keys[hits[first]])
        return pd.DataFrame({"at": at, "blocked": is_blocked})

    return levels, look_up


def keys_of(host: Column, path: Column, forms: list[tuple[int, int]]) -> Column:
    """A URL shortened to each form (labels of the host, characters of the path) that it reaches, longest first, then by host."""
    labels = F.size(F.split(host, r"\."))
    keys = [F.when((labels >= n) & (F.length(path) >= m), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, m)))
            for n, m in forms]
    found = F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")
    ordered = F.array_sort(F.transform(found, lambda k: F.struct(
        -F.length(k), -F.length(F.substring_index(k, "/", 1)), k.alias("key"))))
    return F.transform(ordered, lambda k: k.key)


def judge_urls(pages: DataFrame, url: Column, rules: DataFrame) -> DataFrame:
    """Each row of pages as ``record``, with host, path, rule (null if none fits) and verdict.

    rules has ``host``, ``path`` and ``verdict``.  The forms of rules, pairs of a
    host's labels and a path's length, are few and come to the driver.
    """
    named = rules.select(F.concat("host", "path").alias("key"), "verdict", F.size(F.split("host", r"\.")).alias("labels"),
                         F.length("path").alias("length"))
    forms = sorted((r.labels, r.length) for r in named.select("labels", "length").distinct().collect())
    parts = pages.select(F.struct("*").alias("record"), host_of(url).alias("host"), path_of(url).alias("path"))
    keyed = parts.withColumn("keys", keys_of(F.col("host"), F.col("path"), forms))
    corpus, size = keyed.select(F.explode("keys").alias("key")), pages.count() * len(forms)
    cascades = [build_cascade(listed.select("key").distinct(), corpus, size)
                for listed in (named, named.filter(F.col("verdict") == BLOCK))]
    levels, look_up = first_listed(*cascades)
    hashes = F.flatten(F.transform("keys", lambda k: F.array(*[hashed(k, i) for i in range(levels)])))
    return keyed.withColumn("found", look_up(hashes)).select(
        "record", "host", "path", F.when(F.col("found.at") > 0, F.get("keys", F.col("found.at") - 1)).alias("rule"),
        F.when(F.col("found.blocked"), BLOCK).otherwise(ALLOW).alias("verdict"))
