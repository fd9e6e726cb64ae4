"""Katz backoff scores of texts, learned from the corpus they stand in.

Tokens are words, with A-Z taken as a-z, and one end after each text.  The
model is a bigram model that backs off to single words: counts up to five are
discounted by Good-Turing, over a power law fitted to the counts of counts, and
what a context gives up goes to the words not
seen after it, in proportion to their own chances.  The weight of that step is
computed from the exact sums, so the chances of all words after any context,
one unknown word included, add up to one.  Every word and every pair of the
corpus is counted and has its place in the model, those seen once too.

The model is a table of grams: words, and pairs under the hash of both.  It
is worked out from the written counts where it is read, as most pairs are rare
and their values would take more room than their counts.  The value of a word is the logarithm of its chance plus its backoff
weight as a context; that of a pair is what it gains over backing off.  A
text's score is then the sum over its grams, where a missing pair adds nothing:
each token is scored by its pair if there is one, else by the step below it.

Pairs are counted, and grams looked up, in buckets by hash whose number grows
with the corpus.  It starts at ``LEAST_BUCKETS``: the rare grams of a text then
lie in about as many buckets as there are grams, so what is sent back for a
text does not grow further with the corpus.  The pairs of frequent contexts are spread by both words, and
the ``COMMON`` most frequent grams are at hand wherever texts are read, so no
bucket holds a frequent key.

Null and empty texts consist of the end alone.  Repeated rows are counted and
scored each.  An empty table gives an empty result; without training texts
every word is the unknown one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.text import Texts, mix, slices, word_hashes, word_spans

COMMON = 1 << 18
DISCOUNTED = 5
SLOWEST_FALL = -1.1
HELD_TOKENS = 1 << 21
LEAST_BUCKETS = 128
END = np.uint64(1)


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts in a row, and each text's first token."""
    starts, ends, first = word_spans(texts)
    words = word_hashes(texts.data, starts, ends, lower=True)
    return np.insert(words, first[1:], END), first[:-1] + np.arange(len(first) - 1)


def contexts_of(tokens: np.ndarray) -> np.ndarray:
    """The token before each; an end stands before the first."""
    return np.insert(tokens[:-1], 0, END)


def pair_hashes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context) * np.uint64(3) + word)


def discounts(of: np.ndarray) -> np.ndarray:
    """Factors for counts 0 to DISCOUNTED, given how many grams have counts 1, 2, ... DISCOUNTED + 1.

    Repeated texts make these numbers uneven, so Good-Turing is applied to a
    power law fitted to them.  If it falls faster than 1 / r, as any long
    text's does, all factors lie between 0 and 1; for a handful of grams it
    may not, and the slowest fall that has this property is taken.
    """
    r = np.arange(1.0, len(of) + 1)
    fall = min(np.polyfit(np.log(r), np.log(of + 0.5), 1)[0], SLOWEST_FALL) + 1
    common = r[-1] ** fall  # the share that counts past DISCOUNTED would give up too
    return np.concatenate([[0.0], ((1 + 1 / r[:-1]) ** fall - common) / (1 - common)])


def discounted(n: Column, factors: np.ndarray) -> Column:
    """A count times its factor."""
    few = F.element_at(F.array(*[F.lit(float(x)) for x in factors]), F.least(n, F.lit(DISCOUNTED)).cast("int") + 1)
    return F.when(n <= DISCOUNTED, few * n).otherwise(n.cast("double"))


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def is_frequent(table: DataFrame, size: int) -> Column:
    """True above the lowest count n, in steps of a sixteenth of a doubling, that at most size rows reach."""
    step = F.floor(F.log2("n") * 16)
    steps = table.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # at most 16 * 64 rows
    reached, lowest = 0, 1 << 20
    for row in steps:
        reached += row["count"]
        if reached > size:
            break
        lowest = row["step"]
    return step >= lowest


def looked_up(pairs: DataFrame, words: DataFrame, frequent: Column, key: str, *columns: str) -> DataFrame:
    """pairs with columns of the word in key; only pairs of rare words are moved for it."""
    named = words.select(F.col("gram").alias(key), *columns, frequent.alias("__frequent"))
    common = F.broadcast(named.filter("__frequent").drop("__frequent"))  # at most COMMON rows
    rare = pairs.join(F.broadcast(common.select(key)), key, "left_anti")
    return pairs.join(common, key).unionByName(rare.join(named.filter("not __frequent").drop("__frequent"), key))


@dataclass
class Katz:
    """The model: its words and pairs with their counts, and what holds for all of them."""

    words: DataFrame
    pairs: DataFrame
    factors: np.ndarray
    frequent: Column
    total: int
    distinct: int
    unknown: float
    buckets: int

    def grams(self, chosen: Column) -> DataFrame:
        """The chosen grams (gram, is_word, n, value)."""

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                context, word = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair_hashes(context, word).view(np.int64)), pa.array(np.zeros(len(word), bool)), *batch.columns[2:]],
                    ["gram", "is_word", "n", "value"])

        # A pair's chance is its part of what the context keeps.
        words = self.words.withColumn("log_chance", F.log10("chance")).withColumn(
            "scale", F.log10((1 - F.col("left")) / F.col("kept_all")) - F.col("backoff"))
        pairs = looked_up(self.pairs.filter(chosen), words, self.frequent, "word", "log_chance")
        gains = looked_up(pairs, words, self.frequent, "context", "scale").select(
            "context", "word", "n",
            (F.log10(discounted(F.col("n"), self.factors)) + F.col("scale") - F.col("log_chance")).alias("value"))
        return words.filter(chosen).select(
            "gram", F.lit(True).alias("is_word"), "n", (F.col("log_chance") + F.col("backoff")).alias("value")).union(
            gains.mapInArrow(hashed, "gram long, is_word boolean, n long, value double"))


def token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The tokens of whole texts, about HELD_TOKENS at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        for texts in slices(batch.column(0)):
            held.append(tokens_of(texts)[0])
            if sum(map(len, held)) >= HELD_TOKENS:
                yield held
                held = []
    if held:
        yield held


def count_words(docs: DataFrame) -> DataFrame:
    """Every word and how often it occurs, as a written table (gram, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in token_runs(batches):
            key, n = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["gram", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "gram long, n long")
    return stored(counted.groupBy("gram").agg(F.sum("n").alias("n")), "word-counts", tidy=True)


def summed(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal pairs made one, by context and word."""
    order = np.lexsort((word, context))
    context, word, n = context[order], word[order], n[order]
    new = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1])))
    return context[new], word[new], np.add.reduceat(n, new)


def by_bucket(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, with each column's values packed as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(bucket))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts].astype(np.int32)),
         *[pa.array([c[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for c in columns]],
        ["bucket", *[f"p{i}" for i in range(len(columns))]])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for x in column if x.is_valid), kind)


def count_pairs(docs: DataFrame, words: DataFrame, buckets: int) -> DataFrame:
    """Every pair and how often it occurs, as a written table (context, word, n)."""
    frequent = words.filter(is_frequent(words, 1 << 16)).select("gram").toArrow().column(0).to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(frequent))

    def deal(tokens: list[np.ndarray]) -> pa.RecordBatch:
        context, word = (np.concatenate(x) for x in (list(map(contexts_of, tokens)), tokens))
        context, word, n = summed(context, word, np.ones(len(word), np.int32))
        spread = np.where(find(shared.value, context) >= 0, pair_hashes(context, word), mix(context))
        return by_bucket(spread % np.uint64(buckets), [context, word, n.astype(np.int32)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(deal, token_runs(batches))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        context, word, n = summed(*[unpacked(table.column(i), k) for i, k in ((1, np.uint64), (2, np.uint64), (3, np.int32))])
        yield pa.RecordBatch.from_arrays(
            [pa.array(context.view(np.int64)), pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], ["context", "word", "n"])

    dealt = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, p0 binary, p1 binary, p2 binary")
    return stored(dealt.repartitionById(buckets, "bucket").mapInArrow(
        merge, "context long, word long, n long"), "pair-counts", tidy=True)


def counts_of_counts(table: DataFrame) -> np.ndarray:
    row = table.agg(*[F.count_if(F.col("n") == r) for r in range(1, DISCOUNTED + 2)]).first()
    return np.array(row, float)


def train(docs: DataFrame) -> Katz:
    """Learn from the texts of docs."""
    words = count_words(docs)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    buckets = max(LEAST_BUCKETS, -(-total // HELD_TOKENS))
    of = counts_of_counts(words)
    single = discounts(of)
    given = float(((1 - single[1:]) * np.arange(1, DISCOUNTED + 1) * of[:DISCOUNTED]).sum())
    # The unknown word gets what is discounted; a little, if nothing is.
    free = max(given / max(total, 1), 1 / (total + 1))
    scale = (1 - free) / (1 - given / max(total, 1)) if total > given else 1.0
    words = words.withColumn("chance", discounted(F.col("n"), single) * (scale / max(total, 1)))

    pairs = count_pairs(docs, words, buckets)
    factors = discounts(counts_of_counts(pairs))
    frequent = is_frequent(words, COMMON)
    sums = (looked_up(pairs, words, frequent, "word", "chance").groupBy(F.col("context").alias("gram"))
            .agg(F.sum(discounted(F.col("n"), factors)).alias("kept_all"), F.sum("chance").alias("chance_all")))
    left = F.greatest(1 - F.col("kept_all") / F.col("n"), 1 / (F.col("n") + 1))
    contexts = stored(words.join(sums, "gram").select(  # every word is a context, if only of an end
        "gram", "n", "chance", left.alias("left"), "kept_all",
        F.log10(left / F.greatest(1 - F.col("chance_all"), F.lit(1e-12))).alias("backoff")), "contexts", tidy=True)
    return Katz(contexts, pairs, factors, frequent, total, distinct, float(np.log10(free)), buckets)


def score(docs: DataFrame, model: Katz) -> DataFrame:
    """docs without ``text``, with n_tokens, n_known, base_score and score; columns of these names are replaced."""
    added = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (*added, "text")]
    names = [f"c{i}" for i in range(len(kept))]
    context = docs.sparkSession.sparkContext
    buckets, room = np.uint64(model.buckets), model.total + 0.5 * (model.distinct + 1)
    is_common = is_frequent(model.words.select("n").union(model.pairs.select("n")), COMMON)

    def arrays(table: pa.Table) -> list[np.ndarray]:
        """Grams rising, with what each adds to n_known, base_score and score."""
        gram, is_word, n, value = (table.column(i).to_numpy() for i in range(4))
        order = np.argsort(gram.view(np.uint64))
        base = np.where(is_word, np.log10((n + 0.5) / room), 0)
        return [gram.view(np.uint64)[order], is_word[order].astype(float), base[order], value[order]]

    shared = context.broadcast(arrays(model.grams(is_common).toArrow()))  # at most COMMON rows
    sums = [pa.field(x, pa.float64()) for x in ("known", "base", "log")]
    packed = [pa.field("p0", pa.binary()), pa.field("p1", pa.binary())]

    def filled(columns: dict[str, pa.Array], schema: pa.Schema, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with the sums of its common grams, and packed rows of the other grams."""
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            own = [pa.field(n, c.type) for n, c in zip(names, batch.columns[1:])]
            schema = pa.schema([pa.field("bucket", pa.int32()), *packed, pa.field("row", pa.int64()),
                                pa.field("n_tokens", pa.int64()), *sums, *own])
            for texts in slices(batch.column(0)):
                tokens, first = tokens_of(texts)
                n, sizes = texts.last - texts.first, np.diff(np.append(first, len(tokens)))
                owner = np.tile(np.repeat(np.arange(n), sizes), 2)
                grams = np.concatenate([tokens, pair_hashes(contexts_of(tokens), tokens)])
                at = find(shared.value[0], grams)
                has = at >= 0
                found = [np.bincount(owner[has], values[at[has]], minlength=n) for values in shared.value[1:]]
                yield filled({"bucket": pa.array((np.arange(row, row + n) % int(buckets)).astype(np.int32)),
                              "row": pa.array(np.arange(row, row + n)), "n_tokens": pa.array(sizes.astype(np.int64)),
                              **{f.name: pa.array(x) for f, x in zip(sums, found)},
                              **{f.name: c.slice(texts.first, n) for f, c in zip(own, batch.columns[1:])}}, schema, n)
                rest = by_bucket(grams[~has] % buckets, [grams[~has], row + owner[~has]])
                yield filled(dict(zip(rest.schema.names, rest.columns)), schema, rest.num_rows)
                row += n

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = arrays(pa.Table.from_batches([batch]))
            yield by_bucket(table[0] % buckets, [table[0], np.stack(table[1:], axis=1)])

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass on the rows of texts; turn packed grams into sums by text."""
        model_rows, asked = [], []
        for batch in batches:
            out = pa.schema([f for f in batch.schema if f.name not in ("bucket", "p0", "p1", "is_model")])
            texts = batch.filter(batch.column("row").is_valid())
            if texts.num_rows:
                yield texts.select(out.names)
            grams = pa.Table.from_batches([batch.filter(batch.column("row").is_null())]).select(["p0", "p1", "is_model"])
            for rows, flag in ((model_rows, grams["is_model"]), (asked, pc.invert(grams["is_model"]))):
                rows.append(grams.filter(flag))
        if not asked or not (table := pa.concat_tables(asked)).num_rows:
            return
        keys = pa.concat_tables(model_rows)
        gram, values = unpacked(keys["p0"], np.uint64), unpacked(keys["p1"], np.float64).reshape(-1, 3)
        order = np.argsort(gram)
        at = find(gram[order], unpacked(table["p0"], np.uint64))
        has = at >= 0
        rows, owner = np.unique(unpacked(table["p1"], np.int64)[has], return_inverse=True)
        found = [np.bincount(owner, column, minlength=len(rows)) for column in values[order[at[has]]].T]
        for a in range(0, len(rows), 1 << 16):
            part = slice(a, a + (1 << 16))
            yield filled({"row": pa.array(rows[part]), **{f.name: pa.array(x[part]) for f, x in zip(sums, found)}},
                         out, len(rows[part]))

    result = "row long, n_tokens long, known double, base double, log double" + "".join(
        f", {n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(names, kept))
    texts = docs.select(F.col("text").cast("string"), *[F.col(c).alias(n) for n, c in zip(names, kept)]).mapInArrow(
        near, f"bucket int, p0 binary, p1 binary, {result}").withColumn("is_model", F.lit(False))
    grams = model.grams(~is_common).mapInArrow(pack, "bucket int, p0 binary, p1 binary").withColumn("is_model", F.lit(True))
    added_up = (texts.unionByName(grams, allowMissingColumns=True).repartitionById(model.buckets, "bucket")
                .mapInArrow(far, result).groupBy("row")
                .agg(F.max("n_tokens").alias("n_tokens"), *[F.sum(f.name).alias(f.name) for f in sums],
                     *[F.first(n, ignorenulls=True).alias(n) for n in names]))
    unknown = F.col("n_tokens") - F.col("known")
    return added_up.select(
        *[F.col(n).alias(c) for n, c in zip(names, kept)], "n_tokens", F.col("known").cast("long").alias("n_known"),
        (F.col("base") + unknown * float(np.log10(0.5 / room))).alias("base_score"),
        (F.col("log") + unknown * model.unknown).alias("score"))
