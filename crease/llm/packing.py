"""Pack tokenized documents into sequences of one capacity.

A document longer than the capacity C first fills whole sequences.  What
remains has a length in (C / (k + 1), C / k] for some k, its class; a
sequence of class k takes k such remainders, whatever else there is, so each
worker packs what it reads without asking another.  The room left over in
those sequences is filled with further documents, cut where a sequence ends.
Only the last sequence of each packed block can stay short.

Null and empty texts consist of the end id alone.  Repeated rows are packed
each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.text import slices
from crease.llm.tokens import word_tokenizer

CAPACITY = 2048
BLOCK_TOKENS = 2_000_000


def harmonic_pack(lengths: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Cut documents of these lengths (1 or more) into pieces and place them.

    Returns per piece, in the order of documents and then of their tokens,
    the document's number, start and length there, sequence and offset there.
    """
    lengths = np.asarray(lengths, np.int64)
    whole, rest = lengths // capacity, lengths % capacity
    n_whole = int(whole.sum())
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(n_whole) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    parts = [(doc, start, np.full(n_whole, capacity), np.arange(n_whole), np.zeros(n_whole, np.int64))]

    left = np.flatnonzero(rest)
    size = rest[left]
    kind = capacity // np.maximum(size, 1)

    def bins(first: int) -> np.ndarray:
        """Sequences of each class for the remainders from first on."""
        count = np.bincount(kind[first:], minlength=1)
        return -(-count // np.maximum(np.arange(len(count)), 1))

    total = np.concatenate([[0], np.cumsum(size)])
    low, high = 0, len(left)  # the first remainders fill gaps; as few as will do
    while low < high:
        middle = (low + high) // 2
        if bins(middle).sum() * capacity <= total[-1]:
            high = middle
        else:
            low = middle + 1
    filler = low

    order = filler + np.argsort(kind[filler:], kind="stable")
    per_class = np.bincount(kind[order], minlength=1)
    nth = np.arange(len(order)) - np.repeat(np.cumsum(per_class) - per_class, per_class)
    n_bins = bins(filler) if filler < len(left) else np.zeros(1, np.int64)
    first_bin = np.cumsum(n_bins) - n_bins
    at = first_bin[kind[order]] + nth // np.maximum(kind[order], 1) if len(order) else np.zeros(0, np.int64)
    ends = np.cumsum(size[order])
    used = np.bincount(at, weights=size[order], minlength=int(n_bins.sum())).astype(np.int64)
    base = np.cumsum(used) - used
    parts.append((left[order], whole[left[order]] * capacity, size[order], n_whole + at,
                  ends - size[order] - (base[at] if len(at) else 0)))

    gaps = capacity - used
    extra = -(-max(0, int(total[filler] - gaps.sum())) // capacity)
    gaps = np.concatenate([gaps, np.full(extra, capacity, np.int64)])
    taken = np.concatenate([used, np.zeros(extra, np.int64)])
    gap_ends = np.cumsum(gaps)
    cuts = np.unique(np.concatenate([total[:filler + 1], gap_ends[gap_ends < total[filler]]]))
    a, b = cuts[:-1], cuts[1:]
    which, room = np.searchsorted(total[:filler + 1], a, "right") - 1, np.searchsorted(gap_ends, a, "right")
    parts.append((left[which], whole[left[which]] * capacity + a - total[which], b - a, n_whole + room,
                  taken[room] + a - (gap_ends[room] - gaps[room])))

    doc, start, length, sequence, offset = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((start, doc))
    return {"doc": doc[order], "start": start[order], "length": length[order],
            "sequence": sequence[order], "offset": offset[order]}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the tokenizer's definition (JSON text); ``ids`` are the
    piece's token ids as little-endian 32-bit numbers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition.value)
        sequences = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        streams: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequences
            lengths, ids, docs_of = np.concatenate(counts), np.concatenate(streams), pa.concat_arrays(keys)
            keys.clear(), streams.clear(), counts.clear()
            placed = harmonic_pack(lengths, capacity)
            offsets = np.concatenate([[0], np.cumsum(placed["length"])]) * 4
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            out = pa.RecordBatch.from_arrays(
                [docs_of.take(pa.array(placed["doc"])), pa.array(placed["start"]), pa.array(placed["length"]),
                 pieces.cast(pa.binary()), pa.array(lengths[placed["doc"]]),
                 pa.array(placed["sequence"] + sequences), pa.array(placed["offset"])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences += int(placed["sequence"].max()) + 1
            return out

        for batch in batches:
            for texts in slices(batch.column(1)):
                ids, count = encoder.ids(texts)
                ends = np.cumsum(count)
                keys.append(batch.column(0).slice(texts.first, texts.last - texts.first))
                streams.append(np.insert(ids, ends, end_id))
                counts.append(count + 1)
                if sum(map(len, streams)) >= block_tokens:
                    yield flush()
        if counts:
            yield flush()

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        pack, f"doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
