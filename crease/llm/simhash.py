"""Near-duplicate documents by SimHash fingerprints and covering anchors.

A fingerprint has 64 bits, each the majority among the hashes of a text's
word shingles.  Texts whose fingerprints differ in at most three bits are
linked.  To find those pairs, the fingerprint is cut into two halves, one of
which then differs in at most one bit.  The codewords of the Hamming code of
length 31 are the anchors: each half-fingerprint has one within one bit (the
covering radius).  A fingerprint goes to every anchor within two bits (the
radius plus one), so it meets each partner at the partner's nearest anchor,
and only fingerprints at one anchor are compared.

Equal fingerprints are compared once.  Each task reports a spanning set of
the links that it finds, not the pairs.  Null and empty texts have
fingerprint 0.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.components import connected, local_roots
from crease.llm.storage import keeps_columns, stored
from crease.llm.text import Texts, gathered, slices, word_spans

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PAIRS_AT_ONCE = 2_000_000

# Bit k of a byte as a count in byte k of a 64-bit word.
SPREAD = sum(((np.arange(256, dtype=np.uint64) >> np.uint64(k)) & np.uint64(1)) << np.uint64(8 * k) for k in range(8))
# A codeword's check bits: bit j says whether the sum of its bits at places (from 1) with bit j set is odd.
CHECKS = [sum(1 << (place - 1) for place in range(1, 32) if place >> j & 1) for j in range(5)]


def fingerprints_of(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of every text, as unsigned 64-bit numbers."""
    raw, bounds = texts.data.tobytes().lower(), texts.offsets.tolist()
    starts, ends, first = word_spans(texts)
    joined = b" ".join([b" ".join(raw[a:b].split()) for a, b in zip(bounds, bounds[1:]) if not raw[a:b].isspace() and b > a])
    sizes = ends - starts
    place = np.cumsum(sizes + 1) - sizes - 1
    words = np.diff(first)
    shingles = np.where(words, np.maximum(words - shingle_words + 1, 1), 0)
    before = np.cumsum(shingles) - shingles
    head = np.arange(int(shingles.sum())) - np.repeat(before - first[:-1], shingles)
    tail = np.minimum(head + shingle_words, np.repeat(first[1:], shingles)) - 1
    cuts = map(slice, place[head].tolist(), (place[tail] + sizes[tail]).tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)), np.uint64, len(head))

    out = np.zeros(len(words), np.uint64)
    full = np.flatnonzero(shingles)
    if not len(full):
        return out
    runs = -(-shingles[full] // 255)  # counts of up to 255 fit a byte
    run_first = np.cumsum(runs) - runs
    at = np.repeat(before[full], runs) + 255 * (np.arange(int(runs.sum())) - np.repeat(run_first, runs))
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    for k in range(8):
        counts = np.add.reduceat(SPREAD[octets[:, k]], at).astype("<u8").view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(counts, run_first, axis=0, dtype=np.int64)
        bits = counts * 2 > shingles[full, None]
        out[full] |= (bits.astype(np.uint64) << np.arange(8 * k, 8 * k + 8, dtype=np.uint64)).sum(1)
    return out


def fingerprint(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every document; the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints_of(t, shingle_words) for t in slices(batch.column(1))]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(found).view(np.int64))], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col("text").cast("string")).mapInArrow(run, f"{key} {kind}, fingerprint long")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors within two bits of 31-bit numbers: the number's index, the anchor, whether it is the nearest."""
    syndrome = sum((np.bitwise_count(half & np.uint64(c)).astype(np.int64) & 1) << j for j, c in enumerate(CHECKS))
    bit = np.concatenate([[0], np.uint64(1) << np.arange(31, dtype=np.uint64)]).astype(np.uint64)
    index, anchor, nearest = [np.arange(len(half))], [half ^ bit[syndrome]], [np.ones(len(half), bool)]
    for place in range(1, 32):  # two flipped places whose sum is the syndrome
        other = place ^ syndrome
        found = np.flatnonzero((syndrome > 0) & (other > place))
        index.append(found)
        anchor.append(half[found] ^ bit[place] ^ bit[other[found]])
        nearest.append(np.zeros(len(found), bool))
    return np.concatenate(index), np.concatenate(anchor), np.concatenate(nearest)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), a > b, that connect all distinct fingerprints at most max_bits apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for side in (0, 1):
                half = (values >> np.uint64(32 * side)) & np.uint64(2**31 - 1)
                index, anchor, nearest = anchors(half)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchor | np.uint64(side << 31)).view(np.int64)), pa.array(values[index].view(np.int64)),
                     pa.array(nearest)], ["anchor", "fingerprint", "nearest"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gathered(batches)
        if table is None:
            return
        anchor, value, nearest = (table.column(i).to_numpy() for i in range(3))
        nodes, node = np.unique(value, return_inverse=True)  # in signed order, as SQL compares them
        order = np.lexsort((~nearest, anchor))
        node, nearest = node[order], nearest[order]
        ends = np.flatnonzero(np.diff(anchor[order], append=anchor[order][-1:] + 1)) + 1
        starts = np.concatenate([[0], ends[:-1]])
        homes = np.add.reduceat(nearest.astype(np.int64), starts)
        bits, roots = nodes.view(np.uint64), np.arange(len(nodes))
        # Each row meets the homes of its anchor.
        partners, first = np.repeat(homes, ends - starts), np.repeat(starts, ends - starts)
        partners[np.repeat((ends - starts) == 1, ends - starts)] = 0
        done = np.concatenate([[0], np.cumsum(partners)])
        row = 0
        while row < len(partners):
            last = max(row + 1, int(np.searchsorted(done, done[row] + PAIRS_AT_ONCE, "right")) - 1)
            count = partners[row:last]
            x = np.repeat(np.arange(row, last), count)
            y = np.repeat(first[row:last] - (done[row:last] - done[row]), count) + np.arange(len(x))
            near = np.bitwise_count(bits[node[x]] ^ bits[node[y]]) <= max_bits
            roots = local_roots(len(nodes), node[x[near]], node[y[near]], roots)
            row = last
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[roots[linked]])], ["a", "b"])

    return (prints.select("fingerprint").mapInArrow(replicate, "anchor long, fingerprint long, nearest boolean")
            .repartition("anchor").mapInArrow(compare, "a long, b long"))


def group_documents(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    component_id is the smallest key among the documents reachable over links.
    """
    prints = stored(fingerprint(docs, key, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "fingerprint-classes")
    tree = connected(near_links(classes, max_bits))
    labelled = (classes.join(tree, classes.fingerprint == tree.node, "left")
                .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = labelled.groupBy("root").agg(F.min("least").alias("component_id")).withColumnRenamed("root", "top")
    names = stored(labelled.join(least, F.col("root") == F.col("top"))
                   .select(F.col("fingerprint").alias("print"), "component_id"), "fingerprint-groups")
    return (prints.join(names, F.col("fingerprint") == F.col("print"))
            .select(key, "fingerprint", "component_id"))


@keeps_columns("doc_id", "text")
def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Rows without doc_id stand for a group only if it has no other rows.  Texts
    that share an id are separate documents; of rows with equal id and text one
    stays.
    """
    number = F.col("doc_id").cast("long")
    keyed = docs.withColumn("__key", F.struct(number.isNull().alias("unnamed"), F.coalesce(number, F.lit(0)).alias("id"),
                                              F.xxhash64("text").alias("text")))
    kept = group_documents(keyed.select("__key", "text"), "__key", **options).select("component_id").distinct()
    return (keyed.join(kept, F.col("__key") == F.col("component_id"), "left_semi")
            .dropDuplicates(["__key"]).select(*docs.columns))
