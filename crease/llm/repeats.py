"""Remove passages that stand elsewhere too, by a sparse, distributed suffix array.

A passage is repeated if the ``length`` bytes from some place on also start at
another place of the corpus.  Sorting a suffix for every byte would move the
text hundreds of times over, so suffixes are chosen by content: each window of
``length`` bytes names the place in it whose first ``lead`` bytes hash lowest
(the leftmost of equals).  Equal windows name the same place, so their named
suffixes begin alike and stand together in the suffix order.  Neighbouring
windows mostly name one place; such a run is one row, sorted by the hash of
the suffix's leading bytes, then by that of all bytes under the run's windows.

Sampled splitters deal the rows out by range, so a passage that fills a third
of the corpus is spread over tasks.  Each task sorts its rows key by key,
refining only ties, and compares neighbours; what lies at its edges is
compared with the edges of the other tasks.  A row equal to a neighbour is
repeated whole.  A row that shares only the leading bytes with others may be
repeated in part: its windows are sorted the same way, first in blocks of
``BLOCK`` neighbours and, where a block is again repeated in part, one by one.

Null and empty texts and texts shorter than ``length`` have no windows.
Repeated rows repeat each other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import keeps_columns, stored
from crease.llm.text import BYTE_CODES, MULTIPLIER, gathered, mix, powers, prefix_hashes, slices, substring_hashes

LENGTH = 200
LEAD = 50
BLOCK = 16
WINDOWS_AT_ONCE = 1 << 18
OTHER_CODES = np.random.default_rng(77).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)

ROW = "lead long, body long, doc long, first int, count int, hint binary"


def document_key() -> Column:
    """Tells documents apart by id and text, so that repeated or missing ids do no harm."""
    return F.xxhash64("doc_id", "text")


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, lead: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that name one suffix: text number, first window's place in it, windows, two hashes, suffix's distance."""
    parts = [[] for _ in range(6)]
    ends = offsets[1:]
    place_bits = np.uint64((1 << 22) - 1)
    for at in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        part = data[at:at + WINDOWS_AT_ONCE + length - 1]
        prefix = prefix_hashes(part)
        places = np.arange(len(part) - lead + 1)
        leads = substring_hashes(prefix, places, places + lead)
        least, size, span = (leads & ~place_bits) | places.astype(np.uint64), 1, length - lead + 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        windows = len(part) - length + 1
        least = np.minimum(least[:windows], least[span - size:span - size + windows])
        chosen = (least & place_bits).astype(np.int64)
        low, high = np.searchsorted(ends, at, "right"), np.searchsorted(offsets[:-1], at + windows, "left")
        borders = np.concatenate([offsets[low:high] - at, ends[low:high] - at - length + 1])
        borders = borders[(borders > 0) & (borders < windows)]
        starts = np.unique(np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1, borders]))
        stops = np.append(starts[1:], windows)
        text = np.searchsorted(ends, starts + at, "right")
        inside = starts + at + length <= ends[text]
        text, starts, stops = text[inside], starts[inside], stops[inside]
        for store, values in zip(parts, (text, starts + at - offsets[text], stops - starts, leads[chosen[starts]],
                                         substring_hashes(prefix, starts, stops + length - 1), chosen[starts] - starts)):
            store.append(values)
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in parts)


def row_batch(lead, body, doc, first, count, hint: np.ndarray) -> pa.RecordBatch:
    """Rows to compare; ``hint`` has the same number of bytes for each and is passed through."""
    n, width = hint.shape
    hints = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), n, [None, pa.py_buffer(np.ascontiguousarray(hint))])
    return pa.RecordBatch.from_arrays(
        [pa.array(lead.view(np.int64)), pa.array(body.view(np.int64)), pa.array(doc, pa.int64()),
         pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), hints.cast(pa.binary())],
        ["lead", "body", "doc", "first", "count", "hint"])


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """The order by the first key, ties refined by the next, and so on."""
    order = np.argsort(keys[0])
    fresh = np.ones(len(order), bool)  # the row differs from the one before in the keys so far
    fresh[1:] = np.diff(keys[0][order]) != 0
    for key in keys[1:]:
        tied = np.flatnonzero(~fresh | np.append(~fresh[1:], False))
        if not len(tied):
            break
        group = np.cumsum(fresh)[tied]
        order[tied] = order[tied][np.lexsort((key[order[tied]], group))]
        fresh[1:] |= np.diff(key[order]) != 0
    return order


def compare_neighbours(rows: DataFrame, name: str) -> DataFrame:
    """Sort rows over all tasks and say which are repeated.

    Returns lead, doc, first, count, hint, ``repeated`` (an equal row exists) and
    ``shared`` (a row with the same lead and another body exists; of repeated
    rows only some are marked) for the rows for which either holds.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gathered(batches)
        if table is None:
            return
        lead, body = table.column(0).to_numpy(), table.column(1).to_numpy()
        order = multikey_order(lead, body)
        lead, body = lead[order], body[order]
        new_lead = np.append(True, lead[1:] != lead[:-1])
        new_body = new_lead | np.append(True, body[1:] != body[:-1])
        repeated = ~new_body | ~np.append(new_body[1:], True)
        group = np.cumsum(new_lead) - 1
        starts = np.flatnonzero(new_lead)
        stops = np.append(starts[1:], len(lead)) - 1
        shared = (body[starts] != body[stops])[group] & (new_body | ~repeated)
        edge = (group == 0) | (group == group[-1])
        keep = np.flatnonzero(repeated | shared | edge)
        source = order[keep]
        columns = [table.column(i).combine_chunks().take(pa.array(source)) for i in (2, 3, 4, 5)]
        no_hint = pa.array(~(shared | edge)[keep])  # only rows that are looked at again need it
        columns[3] = pc.if_else(no_hint, pa.scalar(None, pa.binary()), columns[3])
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(repeated[keep]), pa.array(shared[keep]), pa.array(new_body[keep]),
             pa.array(lead[keep], mask=~(shared | edge)[keep]), pa.array(body[keep], mask=~edge[keep]),
             pa.nulls(len(keep), pa.int64())], names)
        at = np.unique([0, len(starts) - 1])  # what the edges hold: the lead, its lowest and highest body
        low, high = starts[at], stops[at]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(at), t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_(), pa.bool_(), pa.bool_())]
            + [pa.array(lead[low]), pa.array(body[low]), pa.array(body[high])], names)

    names = ["doc", "first", "count", "hint", "repeated", "shared", "head", "lead", "body", "last_body"]
    found = stored(rows.repartitionByRange("lead", "body", "doc", "first").mapInArrow(
        compare, "doc long, first int, count int, hint binary, repeated boolean, shared boolean, head boolean, "
                 "lead long, body long, last_body long"), name)
    # At most two rows per task come to the driver.
    bodies: dict[int, list[int]] = {}
    for r in found.filter("last_body is not null").select("lead", "body", "last_body").collect():
        bodies.setdefault(r[0], []).extend({r[1], r[2]})
    spread = [(k, b, v.count(b) > 1, len(set(v)) > 1) for k, v in bodies.items() if len(v) > 1 for b in set(v)]
    spark = rows.sparkSession
    equal = spark.createDataFrame([x[:2] for x in spread if x[2]], "edge_lead long, edge_body long")
    mixed = spark.createDataFrame([(k,) for k in {x[0] for x in spread if x[3]}], "mixed_lead long")
    return (found.filter("last_body is null")
            .join(equal, (F.col("lead") == F.col("edge_lead")) & (F.col("body") == F.col("edge_body")), "left")
            .join(mixed, F.col("lead") == F.col("mixed_lead"), "left")
            .withColumn("repeated", F.col("repeated") | F.col("edge_lead").isNotNull())
            .select("lead", "doc", "first", "count", "hint", "repeated",
                    (F.col("shared") | (F.col("mixed_lead").isNotNull() & (F.col("head") | ~F.col("repeated")))).alias("shared"))
            .filter("repeated or shared"))


def blocks_of(data: np.ndarray, start: np.ndarray, count: np.ndarray, reach: np.ndarray, length: int):
    """Cut runs of windows into blocks of BLOCK, at fixed distances before the named suffix.

    ``start`` is a run's first window and ``reach`` how far its named suffix
    lies ahead.  All windows of a full block share ``length - BLOCK + 1``
    bytes, the core.  Returns per block its run, first window, windows, hashes
    of core and of all bytes, and a hint: the first window's number in the
    full block, the bytes beside the core and a second hash of the core.
    """
    high, low = reach // BLOCK, (reach - count + 1) // BLOCK
    n = high - low + 1
    run = np.repeat(np.arange(len(start)), n)
    number = np.repeat(high, n) - (np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n))
    origin = (start + reach)[run] - BLOCK * number - BLOCK + 1  # the full block's first window
    first = np.maximum(start[run], origin)
    windows = np.minimum((start + count)[run], origin + BLOCK) - first
    core, core_end = origin + BLOCK - 1, origin + length
    prefix = prefix_hashes(data)
    hint = np.zeros((len(run), 2 * BLOCK + 7), np.uint8)
    hint[:, 0] = first - origin
    steps = np.arange(BLOCK - 1)
    left, right = origin[:, None] + steps, core_end[:, None] + steps
    hint[:, 1:BLOCK] = np.where(left >= first[:, None], data[np.maximum(left, 0)], 0)
    hint[:, BLOCK:2 * BLOCK - 1] = np.where(right < (first + windows + length - 1)[:, None],
                                            data[np.minimum(right, len(data) - 1)], 0)
    leads, bodies = substring_hashes(prefix, core, core_end), substring_hashes(prefix, first, first + windows + length - 1)
    second = substring_hashes(prefix_hashes(data, OTHER_CODES), core, core_end)
    hint[:, 2 * BLOCK - 1:] = second.astype("<u8").view(np.uint8).reshape(-1, 8)
    return run, first, windows, leads, bodies, hint


def windows_of(lead: np.ndarray, count: np.ndarray, hint: np.ndarray):
    """The single windows of blocks, from the blocks' hints: block, number in it, two hashes."""
    block = np.repeat(np.arange(len(lead)), count)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    skipped = nth + hint[block, 0]  # bytes of the left side that the window leaves out, and of the right that it has
    second = np.ascontiguousarray(hint[:, 2 * BLOCK - 1:]).view("<u8").ravel()
    hashes = []
    for core, codes in ((lead.view(np.uint64), BYTE_CODES), (second, OTHER_CODES)):
        sides = codes[hint[:, 1:2 * BLOCK - 1]] * powers(MULTIPLIER, 2 * BLOCK - 2)
        total = np.concatenate([np.zeros((len(lead), 1), np.uint64), np.cumsum(sides, 1, dtype=np.uint64)], 1)
        part = total[block, BLOCK - 1 + skipped] - total[block, skipped]
        hashes.append(mix(mix(core[block] + skipped.astype(np.uint64)) + part))
    return block, nth, *hashes


def squeezed(docs: DataFrame) -> DataFrame:
    """docs with the column ``text`` compressed, for a shuffle."""
    at = docs.columns.index("text")

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = pa.array([packer.compress((x.as_py() or "").encode()) for x in batch.column(at)], pa.binary())
            yield batch.set_column(at, "text", texts)

    kinds = ", ".join(f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(squeeze, kinds)


def repeated_stretches(docs: DataFrame, length: int = LENGTH, lead: int = LEAD) -> DataFrame:
    """(doc, first, count): every window of length bytes that also starts elsewhere, as runs of places."""
    if not 2 * BLOCK <= lead <= length - BLOCK:
        raise ValueError("lead must leave room for a block of windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for texts in slices(batch.column(1)):
                text, first, count, leads, bodies, reach = window_runs(texts.data, texts.offsets, length, lead)
                if len(text):
                    yield row_batch(leads, bodies, keys[texts.first + text], first, count,
                                    reach.astype("<i4").view(np.uint8).reshape(-1, 4))

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            for key, packed, runs in zip(*batch.columns):
                data = np.frombuffer(opener.decompress(packed.as_py()), np.uint8)
                first, count = (runs.values.field(i).to_numpy() for i in (0, 1))
                reach = np.frombuffer(b"".join(runs.values.field(2).to_pylist()), "<i4").astype(np.int64)
                run, first, count, leads, bodies, hint = blocks_of(data, first.astype(np.int64), count, reach, length)
                yield row_batch(leads, bodies, np.full(len(run), key.as_py()), first, count, hint)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leads, docs_of, first, count = (batch.column(i).to_numpy() for i in range(4))
            hint = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(len(leads), -1)
            if len(leads):
                block, nth, one, two = windows_of(leads, count, hint)
                yield row_batch(one, two, docs_of[block], first[block] + nth, np.ones(len(nth)), np.zeros((len(nth), 0), np.uint8))

    texts = docs.select(document_key().alias("doc"), F.col("text").cast("string"))
    runs = compare_neighbours(texts.mapInArrow(cut, ROW), "suffixes")
    unsure = (runs.filter("shared").groupBy("doc")
              .agg(F.collect_set(F.struct("first", "count", "hint")).alias("runs")).withColumnRenamed("doc", "key"))
    some = squeezed(texts).join(unsure, F.col("doc") == F.col("key")).select("doc", "text", "runs")
    blocks = compare_neighbours(some.mapInArrow(refine, ROW), "blocks")
    windows = compare_neighbours(blocks.filter("shared").select("lead", "doc", "first", "count", "hint")
                                 .mapInArrow(single, ROW), "windows")
    found = [x.filter("repeated").select("doc", "first", "count") for x in (runs, blocks, windows)]
    return found[0].union(found[1]).union(found[2])


def remove_repeats(docs: DataFrame, length: int = LENGTH, lead: int = LEAD,
                   whole_characters: bool = False) -> DataFrame:
    """docs with ``rest`` (the bytes that remain), ``n_bytes``, ``n_removed`` and ``n_spans`` instead of ``text``.

    ``whole_characters`` also drops the bytes of characters cut in half.
    Columns of docs with these names are replaced.
    """
    added = ["rest", "n_bytes", "n_removed", "n_spans"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            runs = batch.column(1)
            rest, n_bytes, n_removed, n_spans = [], [], [], []
            for text, found in zip(batch.column(0), runs):
                data = opener.decompress(text.as_py())
                n_bytes.append(len(data))
                kept, end, spans, removed = [], 0, 0, 0
                places = found.values
                if places is not None and len(places):
                    start, count = places.field(0).to_numpy(), places.field(1).to_numpy()
                    stop = start + count + length - 1
                    order = np.argsort(start)
                    start, stop = start[order], np.maximum.accumulate(stop[order])
                    opens = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
                    for a, b in zip(start[opens].tolist(), stop[np.append(opens[1:], len(stop)) - 1].tolist()):
                        kept.append(data[end:a])
                        end, spans, removed = b, spans + 1, removed + b - a
                left = b"".join([*kept, data[end:]])
                rest.append(left.decode("utf-8", "ignore").encode() if whole_characters and removed else left)
                n_removed.append(removed)
                n_spans.append(spans)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(rest, pa.binary()), pa.array(n_bytes, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())], [*others, *added])

    kept_columns = [c for c in docs.columns if c not in [*added, "text"]]
    others = [f"c{i}" for i in range(len(kept_columns))]
    runs = (repeated_stretches(docs, length, lead).groupBy("doc")
            .agg(F.collect_list(F.struct("first", "count")).alias("runs")).withColumnRenamed("doc", "key"))
    whole = docs.select(document_key().alias("doc"), F.col("text").cast("string"),
                        *[F.col(c).alias(o) for c, o in zip(kept_columns, others)])
    joined = squeezed(whole).join(runs, F.col("doc") == F.col("key"), "left").select("text", "runs", *others)
    kinds = ", ".join(f"{o} {docs.schema[c].dataType.simpleString()}" for c, o in zip(kept_columns, others))
    out = joined.mapInArrow(cut, (kinds + ", " if kinds else "") + "rest binary, n_bytes long, n_removed long, n_spans long")
    return out.select(*[F.col(o).alias(c) for c, o in zip(kept_columns, others)], *added)


@keeps_columns("doc_id", "text", "n_chars")
def drop_repeats(docs: DataFrame, **options) -> DataFrame:
    """The documents with their repeated passages cut out of ``text``; ``n_chars``, if there, follows.

    Null texts become empty ones.
    """
    out = remove_repeats(docs, whole_characters=True, **options).withColumn("text", F.col("rest").cast("string"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
