"""Token sequences written in training order, for sequential and resumable reads.

The documents that a task reads are tokenized and laid end to end, then cut
into sequences of one length.  A keyed Feistel permutation sends the number
of each sequence to its slot in the training order; where the permutation's
power of four exceeds the number of sequences, it is applied again until the
result lies within.  A shard is a range of slots, written as one file of
fixed-size entries, so slot s begins at byte (s mod shard slots) * entry size
of shard s // shard slots, and a run resumes at any slot with one seek.

The number of sequences must be known before the first slot is given, so
texts are tokenized twice: once to count, once to write.  A repeated task
writes the same bytes under a name of its own; the result names the file
that counts.

Null and empty texts consist of the end id alone.  Repeated rows are written
each.  An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import new_folder, stored
from crease.llm.text import gathered, mix, slices
from crease.llm.tokens import word_tokenizer

LENGTH = 2048
SHARD_SLOTS = 4096
ROUNDS = 6


def permute(numbers: np.ndarray, size: int, key: int, rounds: int = ROUNDS) -> np.ndarray:
    """Send each number below size to another, one to one, by the key."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64))
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def write_order(docs: DataFrame, tokenizer: str, key: int = 1, end_id: int = 1, length: int = LENGTH,
                shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Write all sequences in training order; returns one row per slot.

    Columns: slot, path, offset (bytes), n_tokens (the rest is padded with
    end_id), ids_crc32 of the whole entry, and the doc_ids it holds.  docs
    must be a stored table, which both passes read alike.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    texts_of = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = word_tokenizer(definition.value), 0
        for batch in batches:
            for texts in slices(batch.column(1)):
                tokens += int(encoder.counts(texts).sum()) + texts.last - texts.first
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "sequences": pa.array([-(-tokens // length)], pa.int64())})

    # One row per task of the scan.
    counts = dict(texts_of.mapInArrow(count, "part int, sequences long").collect())
    total, before, at = sum(counts.values()), {}, 0
    for part in sorted(counts):
        before[part], at = at, at + counts[part]
    kind = "<u2" if max(end_id, 0) < 2**16 and len(word_tokenizer(tokenizer).ends_word) <= 2**16 else "<u4"
    size = length * np.dtype(kind).itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_tokenizer(definition.value), TaskContext.get().partitionId()
        ids, owner = np.zeros(0, kind), np.zeros(0, np.int64)  # what is left over, and each document's tokens in it
        owners: list = []
        number = before.get(part, 0)

        def sequences(final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, owner, owners, number
            n = -(-len(ids) // length) if final else len(ids) // length
            if not n:
                return
            used = np.full(n * length, end_id, kind)
            used[:len(ids)] = ids[:n * length]
            ends = np.cumsum(owner)
            first = np.searchsorted(ends, np.arange(n) * length, "right")
            last = np.searchsorted(ends, np.minimum(np.arange(1, n + 1) * length, len(ids)), "left")
            slot = permute(number + np.arange(n), total, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot), pa.array((slot // shard_slots).astype(np.int32)),
                 pa.array(np.minimum(length, len(ids) - np.arange(n) * length).astype(np.int32)),
                 pa.array([owners[a:b + 1] for a, b in zip(first, last)], pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in used.reshape(n, length)], pa.binary())],
                ["slot", "shard", "n_tokens", "doc_ids", "ids"])
            number += n
            rest = len(ids) - n * length
            keep = int(np.searchsorted(ends, n * length, "right")) if rest > 0 else len(owners)
            owner, owners, ids = owner[keep:].copy(), owners[keep:], ids[n * length:]
            if rest > 0:
                owner[0] = ends[keep] - n * length

        for batch in batches:
            for texts in slices(batch.column(1)):
                new, count_ = encoder.ids(texts)
                ids = np.concatenate([ids, np.insert(new, np.cumsum(count_), end_id).astype(kind)])
                owner = np.concatenate([owner, count_ + 1])
                owners = owners + batch.column(0).slice(texts.first, len(count_)).to_pylist()
                yield from sequences(False)
        yield from sequences(True)
        if number != before.get(part, 0) + counts.get(part, 0):
            raise RuntimeError("the documents changed between the two passes")

    folder = new_folder(spark, "training-order")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gathered(batches)
        if table is None:
            return
        table = table.sort_by("slot").combine_chunks()
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        slots, shards = table.column("slot").to_numpy(), table.column("shard").to_numpy()
        for shard in np.unique(shards).tolist():
            a, b = np.searchsorted(shards, [shard, shard + 1]).tolist()
            if not np.array_equal(slots[a:b], np.arange(shard * shard_slots, min((shard + 1) * shard_slots, total))):
                raise RuntimeError(f"shard {shard} lacks a slot or has one twice")
            part, name = table.slice(a, b - a), f"{path}/{shard:08d}-{uuid.uuid4().hex}.bin"
            sums = []
            with system.open_output_stream(name) as out:
                for entry in part.column("ids").chunk(0) if b > a else []:
                    out.write(entry.as_buffer())
                    sums.append(zlib.crc32(entry.as_buffer()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots[a:b]), pa.array([name] * (b - a)), pa.array((slots[a:b] - shard * shard_slots) * size),
                 part.column("n_tokens").combine_chunks(), pa.array(sums, pa.int64()), part.column("doc_ids").combine_chunks()],
                ["slot", "path", "offset", "n_tokens", "ids_crc32", "doc_ids"])

    placed = texts_of.mapInArrow(cut, "slot long, shard int, n_tokens int, doc_ids array<long>, ids binary")
    return stored(placed.repartitionById(max(1, -(-total // shard_slots)), "shard").mapInArrow(
        write, "slot long, path string, offset long, n_tokens int, ids_crc32 long, doc_ids array<long>"), "slots")
