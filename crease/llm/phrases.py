"""Phrases whose words stand together more often than chance has it.

A text falls into pieces at punctuation and line ends, a piece into words.
Each run of up to ``LONGEST - 1`` words, the empty one included, is a prefix
with a stripe: a counter of the words that follow it.  Stripes of all tasks are
added up word by word.  Together they tell all that is needed: an entry counts
the prefix with that word, the sum of the empty prefix's stripe is the number
of words, and a stripe's largest entry tells how often the prefix stands within
the most frequent longer phrase that begins with it.

Only frequent entries matter.  Two passes before count words and pairs, then
longer runs of frequent pairs, by hash, and keep a filter of the frequent ones.
It has ``FILTER_BITS`` bits at any size of the corpus and only spares work: what
it lets through by mistake is counted like the rest and then found rare.
Stripes travel in buckets, a row for all that one task has for one bucket, and
those of very frequent prefixes are cut into ``SLICES`` by their words, so that
no task gathers a whole one.

A phrase is scored at its weakest cut in two: by how much more often the parts
meet than they would if they were spread at random over the language's words.
All of it is integer arithmetic, in decimals where products pass 64 bits.

Null texts count as empty, a null language as ``und``.  Repeated rows count
each.  Equal scores are ranked by count, then by the phrase's bytes.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.katz import HELD_TOKENS, by_bucket, find, unpacked
from crease.llm.storage import stored
from crease.llm.text import IS_SPACE, LOWER, Texts, mix, slices, word_hashes, word_spans

LONGEST = 5
FILTER_BITS = 1 << 26
SLICES = 256
BUCKET_BYTES = 1 << 26
HOT_SHARE = 1 << 12
HELD_ENTRIES = 1 << 20

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
BETWEEN_WORDS = IS_SPACE | ENDS_PIECE


class Words:
    """The words of some texts: hashes that differ by language, and whether the next word follows in the same piece."""

    def __init__(self, texts: Texts, languages: np.ndarray):
        self.starts, self.ends, self.first = word_spans(texts, BETWEEN_WORDS)
        self.owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(self.first))
        self.words = extended(languages[self.owner], word_hashes(texts.data, self.starts, self.ends, lower=True))
        breaks = np.concatenate([[0], np.cumsum(ENDS_PIECE[texts.data])])
        self.joined = np.zeros(len(self.words), bool)
        self.joined[:-1] = (breaks[self.starts[1:]] == breaks[self.ends[:-1]]) & (self.owner[1:] == self.owner[:-1])
        self.pairs = np.zeros(len(self.words), np.uint64)
        self.pairs[:-1] = extended(self.words[:-1], self.words[1:])


def extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of phrases with one word more."""
    return mix(phrase * np.uint64(3) + word)


def language_hashes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    names = [x.encode() for x in coded.dictionary.to_pylist()]
    ends = np.cumsum([len(x) for x in names])
    codes = word_hashes(np.frombuffer(b"".join(names), np.uint8), ends - [len(x) for x in names], ends)
    return codes[coded.indices.to_numpy()]


def narrow(keys: np.ndarray) -> np.ndarray:
    """Forty bits of each hash, as rows of five bytes."""
    return (keys >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]


def widened(column: pa.ChunkedArray) -> np.ndarray:
    rows = unpacked(column, np.uint8).reshape(-1, 5)
    out = np.zeros((len(rows), 8), np.uint8)
    out[:, :5] = rows
    return out.view(np.uint64).ravel()


def words_and_pairs(found: Words, _: None) -> list[np.ndarray]:
    return [found.words, found.pairs[found.joined]]


def longer_runs(found: Words, bits: np.ndarray) -> list[np.ndarray]:
    """The hashes of all runs of three words and more whose pairs are frequent."""
    pair = found.joined & passes(bits, found.pairs)
    at = np.flatnonzero(pair)
    phrase, out = found.pairs[at], []
    for size in range(2, LONGEST):
        fits = pair[at + size - 1]
        at = at[fits]
        phrase = extended(phrase[fits], found.words[at + size])
        out.append(phrase)
    return out


def bucket_count(size: int) -> int:
    """Buckets for a corpus of so many bytes."""
    return max(64, -(-size // BUCKET_BYTES))


def frequent_grams(docs: DataFrame, least: int, size: int, grams_of: Callable, bits: np.ndarray | None = None) -> DataFrame:
    """The grams (gram, n) that occur least times or more, under forty bits of their hash."""
    buckets, shared = np.uint64(bucket_count(size)), docs.sparkSession.sparkContext.broadcast(bits)

    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        # Most occur once; they need no count.
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        for part, columns in ((n == 1, []), (n > 1, [n[n > 1].astype(np.int32)])):
            dealt = by_bucket((keys[part] >> np.uint64(24)) % buckets, [narrow(keys[part]), *columns])
            if not columns:
                dealt = dealt.append_column("p1", pa.nulls(dealt.num_rows, pa.binary()))
            yield dealt

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            languages = language_hashes(batch.column(1))
            for texts in slices(batch.column(0)):
                held += grams_of(Words(texts, languages[texts.first:texts.last]), shared.value)
                if sum(map(len, held)) >= HELD_TOKENS:
                    yield from counted(held)
                    held = []
        if held:
            yield from counted(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        once = table.filter(pc.is_null(table["p1"]))
        more = table.filter(pc.is_valid(table["p1"]))
        single = widened(once["p0"])
        keys = np.concatenate([single, widened(more["p0"])])
        n = np.concatenate([np.ones(len(single), np.int64), unpacked(more["p1"], np.int32)])
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.add.reduceat(n[order], new)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[new][n >= least].view(np.int64)), pa.array(n[n >= least])], ["gram", "n"])

    dealt = docs.mapInArrow(count, "bucket int, p0 binary, p1 binary").repartitionById(int(buckets), "bucket")
    return stored(dealt.mapInArrow(merge, "gram long, n long"), "frequent-grams", tidy=True)


def filter_of(grams: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, set at the place of each gram."""
    place = F.col("gram") % FILTER_BITS
    rows = grams.groupBy((place / 64).cast("int").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(gram % {FILTER_BITS} % 64 as int)))").alias("bits")).toArrow()  # at most FILTER_BITS / 64
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint8)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys >> np.uint64(24)) % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def joined_text(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words in lower case with one space after each, and where each begins (one more at the end)."""
    sizes = found.ends - found.starts + 1
    at = np.concatenate([[0], np.cumsum(sizes)])
    text = LOWER[np.append(texts.data, 32)][np.repeat(found.starts - at[:-1], sizes) + np.arange(at[-1])]
    text[at[1:] - 1] = 32
    return text, at


def substrings(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of a text as strings; an end before its start gives an empty one."""
    sizes = np.maximum(ends - starts, 0)
    at = np.concatenate([[0], np.cumsum(sizes)])
    data = text[np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def entries(texts: Texts, names: pa.Array, languages: np.ndarray, bits: np.ndarray, hot: np.ndarray) -> Iterator[pa.Table]:
    """What the texts add to the stripes (language, prefix, deal, word, n), by the prefix's length.

    Only words that are frequent after the prefix count; after the empty one,
    the others count under the empty word.  deal spreads the stripes.
    """
    found = Words(texts, languages)
    words, count = found.words, len(found.words)
    if not count:
        return
    text, begins = joined_text(texts, found)
    at, prefix, phrase = np.arange(count), languages[found.owner], words
    for size in range(LONGEST):
        if size:
            phrase = extended(prefix, words[np.minimum(at + size, count - 1)])
        follows = passes(bits, phrase) & (found.joined[at + size - 1] if size else True)
        _, index, n = np.unique(np.where(follows, phrase, prefix), return_index=True, return_counts=True)
        keep = follows[index] if size else slice(None)
        index, n = index[keep], n[keep]
        first, goes_on, key = at[index], follows[index], prefix[index]
        cut = (find(hot, key >> np.uint64(24)) >= 0) | (size == 0)
        after = begins[first + size]
        yield pa.table({
            "language": names.take(pa.array(found.owner[first])),
            "prefix": substrings(text, begins[first], after - 1),
            "deal": mix(key + np.where(cut & goes_on, phrase[index] % np.uint64(SLICES), np.uint64(0))).view(np.int64),
            "word": substrings(text, after, np.where(goes_on, begins[np.minimum(first + size + 1, count)] - 1, after)),
            "n": n})
        at, prefix = at[follows], phrase[follows]


KEYS = ["language", "prefix", "deal", "word"]


def added(table: pa.Table) -> pa.Table:
    """Equal entries made one."""
    return table.group_by(KEYS).aggregate([("n", "sum")]).rename_columns([*KEYS, "n"])


def count_stripes(docs: DataFrame, grams: DataFrame, size: int) -> DataFrame:
    """The stripes that each task finds: a row per bucket, with a list of stripes."""
    hot = grams.filter(F.col("n") >= max(1, size // HOT_SHARE)).select("gram").toArrow()  # at most LONGEST * HOT_SHARE rows
    shared = docs.sparkSession.sparkContext.broadcast((filter_of(grams), np.sort(hot["gram"].to_numpy().view(np.uint64))))
    buckets = np.uint64(bucket_count(size))

    def striped(table: pa.Table) -> pa.RecordBatch:
        found = table.group_by(KEYS[:3]).aggregate([("word", "list"), ("n", "list")])
        bucket = (found["deal"].to_numpy().view(np.uint64) % buckets).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        found, bucket = found.take(order).combine_chunks(), bucket[order]
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        stripes = pa.StructArray.from_arrays([found[c].combine_chunks() for c in ("language", "prefix", "word_list", "n_list")],
                                             ["language", "prefix", "words", "counts"])
        return pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), pa.ListArray.from_arrays(
            pa.array(np.append(cuts, len(bucket)).astype(np.int32)), stripes)], ["bucket", "stripes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            languages = language_hashes(batch.column(1))
            for texts in slices(batch.column(0)):
                part = slice(texts.first, texts.last)
                new = list(entries(texts, batch.column(1).slice(texts.first, texts.last - texts.first), languages[part], *shared.value))
                held, rows = held + new, rows + sum(map(len, new))
                if rows >= HELD_ENTRIES:
                    held = [added(pa.concat_tables(held))]
                    rows = len(held[0])
                    if rows >= HELD_ENTRIES // 2:
                        yield striped(held[0])
                        held, rows = [], 0
        if rows:
            yield striped(added(pa.concat_tables(held)))

    return docs.mapInArrow(
        count, "bucket int, stripes array<struct<language: string, prefix: string, words: array<string>, counts: array<long>>>")


def merge_stripes(stripes: DataFrame, buckets: int, least: int) -> DataFrame:
    """How often each frequent phrase occurs (language, phrase, size, n), and within the most frequent one that goes on from it.

    The empty phrase has the number of the language's words.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for batch in batches:
            rows = pa.table(dict(zip(["language", "prefix", "words", "counts"], batch.column(1).flatten().flatten())))
            place = pc.list_parent_indices(rows["words"].combine_chunks())
            tables.append(rows.select(["language", "prefix"]).take(place).append_column(
                "word", pc.list_flatten(rows["words"])).append_column("n", pc.list_flatten(rows["counts"])))
        if not tables:
            return
        keys = ["language", "prefix", "word"]
        merged = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
        first = merged.filter(pc.equal(merged["prefix"], ""))
        merged = merged.filter(pc.and_(pc.greater_equal(merged["n"], least), pc.not_equal(merged["word"], "")))
        inner = merged.filter(pc.not_equal(merged["prefix"], ""))
        single = merged.filter(pc.equal(merged["prefix"], ""))
        none = lambda table: pa.nulls(len(table), pa.int64())
        total = first.group_by("language").aggregate([("n", "sum")])
        within = inner.group_by(["language", "prefix"]).aggregate([("n", "max")])
        for language, phrase, n, longer in (
                (total["language"], pa.array([""] * len(total)), total["n_sum"], none(total)),
                (single["language"], single["word"], single["n"], none(single)),
                (inner["language"], pc.binary_join_element_wise(inner["prefix"], inner["word"], " "), inner["n"], none(inner)),
                (within["language"], within["prefix"], none(within), within["n_max"])):
            yield from pa.table({"language": language, "phrase": phrase, "n": n, "within": longer}).to_batches()

    merged = stripes.repartitionById(buckets, "bucket").mapInArrow(merge, "language string, phrase string, n long, within long")
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return merged.groupBy("language", "phrase").agg(F.sum("n").alias("n"), F.max("within").alias("within")).withColumn("size", size)


def looked_up(rows: DataFrame, phrases: DataFrame, phrase: Column, name: str, common: int) -> DataFrame:
    """rows with the count of another phrase of their language; only rare phrases are looked up by shuffling."""
    found = phrases.select("language", F.col("phrase").alias("__phrase"), F.col("n").alias(name))
    keys, keyed = ["language", "__phrase"], rows.withColumn("__phrase", phrase)
    frequent = F.broadcast(found.filter(F.col(name) >= common))  # at most (LONGEST + 1) * HOT_SHARE rows
    rare = keyed.join(frequent, keys, "left_anti").join(found.filter(F.col(name) < common), keys)
    return keyed.join(frequent, keys).unionByName(rare).drop("__phrase")


def lift() -> Column:
    """1000 a n / (l r), rounded down."""
    return F.expr("cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))"
                  " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def score_phrases(docs: DataFrame, least: int = 100, within_percent: int = 100) -> DataFrame:
    """All phrases of two words or more that occur least times, with the counts at their weakest cut.

    docs has ``text`` and ``lang``; the result language, phrase, a (its count), l
    and r (those of its parts), n (words of the language) and score.
    Phrases that stand within one longer phrase as often as within_percent of a
    hundred times are left out.
    """
    texts = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    short = frequent_grams(texts, least, size, words_and_pairs)
    grams = short.union(frequent_grams(texts, least, size, longer_runs, filter_of(short)))
    phrases = stored(merge_stripes(count_stripes(texts, grams, size), bucket_count(size), least), "phrases")
    common = max(1, (phrases.filter("size = 0").agg(F.sum("n")).first()[0] or 0) // HOT_SHARE)

    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    without_first = phrases.filter("size > 2").select("language", part(F.lit(2), F.col("size") - 1).alias("phrase"), F.col("n").alias("within"))
    within = phrases.select("language", "phrase", "within").union(without_first).groupBy("language", "phrase").agg(
        F.max("within").alias("within"))
    alone = F.coalesce(F.col("within") * 100 < F.col("n") * within_percent, F.lit(True))
    chosen = phrases.filter("size > 1").drop("within").join(within, ["language", "phrase"]).filter(alone)

    cuts = chosen.select("language", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = looked_up(cuts, phrases, part(F.lit(1), F.col("cut")), "l", common)
    cuts = looked_up(cuts, phrases, part(F.col("cut") + 1, F.col("size") - F.col("cut")), "r", common)
    cuts = looked_up(cuts, phrases, F.lit(""), "n", common)
    weakest = F.min(F.struct(lift().alias("score"), "cut", "l", "r", "n", "a")).alias("w")
    return cuts.groupBy("language", "phrase").agg(weakest).select("language", "phrase", "w.a", "w.l", "w.r", "w.n", "w.score")


def best_phrases(scored: DataFrame, most: int) -> DataFrame:
    """The highest scores of each language, with their rank from 1."""
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
