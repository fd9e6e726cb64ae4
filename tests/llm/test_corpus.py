"""The corpus operators against brute force and round trips, on small made-up texts."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm import katz, mixing, order, packing, quality, repeats, repetition, search, simhash, warc
from crease.llm.queries import tokenizer_definition
from crease.llm.storage import stored
from crease.llm.text import slices
from tests.conftest import data_dir

rng = np.random.default_rng(5)
WORDS = ["the", "of", "Stone", "river,", "été", "mill", "and", "a", "x1", "ñandú.", "light", "over", "###", "corn"]


def made_up(n: int) -> str:
    return "".join(str(w) + str(s) for w, s in zip(rng.choice(WORDS, n), rng.choice([" ", "  ", "\n", "\t"], n, p=[.8, .05, .1, .05])))


PASSAGE = made_up(90)
LONG = made_up(400)
# Made-up rows with nulls, empty, long and repeated texts, near copies and ids that occur twice.
ROWS = [(1, LONG, "a"), (2, LONG, "a"), (3, LONG + " more", None), (4, None, "b"), (5, "", "b"), (6, " \n\t", "a"),
        (7, made_up(50) + PASSAGE + made_up(60), "a"), (8, PASSAGE + made_up(30), "c"), (9, "one two", "c"),
        (10, made_up(5000), "a"), (11, "ab" * 300, None), (12, made_up(300), "b"), (12, made_up(200), "b"),
        (None, made_up(100), "a"), (12, ROW := made_up(210), "b"), (12, ROW, "b")]
SCHEMA = "doc_id long, text string, source string, taken long, runs string"


@pytest.fixture(scope="module")
def docs(spark):
    return stored(spark.createDataFrame([(*r, 5, "own") for r in ROWS], SCHEMA).repartition(3), "made-up")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_every_operator_takes_an_empty_table(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    definition = tokenizer_definition()
    for df in (katz.score(empty, katz.train(empty)), repetition.measure(empty), order.write_order(empty, definition),
               simhash.group_documents(empty), simhash.drop_near_copies(empty), quality.keep_good(empty, labels),
               packing.pack_documents(empty, definition), mixing.mix_documents(empty), repeats.drop_repeats(empty),
               warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))),
               search.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert df.count() == 0


def turing(of: list[int]) -> list[float]:
    """Discount factors for counts 0 to 5 from the expected counts of a line through the logarithms."""
    x, y = [math.log(r) for r in range(1, 7)], [math.log(n + 0.5) for n in of]
    mx, my = sum(x) / 6, sum(y) / 6
    slope = min(sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x), -1.1)
    expected = [r**slope for r in range(1, 7)]
    given_up = 6 * expected[5] / expected[0]
    return [0] + [((r + 1) * expected[r] / expected[r - 1] / r - given_up) / (1 - given_up) for r in range(1, 6)]


def test_discounts_hold_on_uneven_counts(spark):
    """Many copies of a text make one count of counts larger than the one before."""
    for of in ([200, 90, 50, 400, 25, 20], [457000, 60000, 30000, 22000, 14000, 9000], [3, 0, 0, 0, 0, 0], [0] * 6):
        found = katz.discounts(np.array(of, float))
        assert np.allclose(found, turing(of)) and (found[1:] > 0).all() and (found[1:] < 1).all() and (np.diff(found) > 0).all()
    for folder in ("sf0.01", "odd"):
        words_ = katz.count_words(spark.read.parquet(data_dir(f"{folder}/documents.parquet")))
        factors = katz.discounts(katz.counts_of_counts(words_))[1:]
        assert 0 < factors.min() and factors.max() < 1


@pytest.mark.parametrize("common, held", [(katz.COMMON, katz.HELD_TOKENS), (5, 500)])
def test_word_chances(docs, monkeypatch, common, held):
    """Scores equal those of a model of dictionaries, whose chances add up to one after every context."""
    monkeypatch.setattr(katz, "COMMON", common)
    monkeypatch.setattr(katz, "HELD_TOKENS", held)
    monkeypatch.setattr(katz, "LEAST_BUCKETS", 3)
    texts = [[*words(re.sub("[A-Z]", lambda m: m[0].lower(), x or "")), ""] for _, x, _ in ROWS]
    taught = [t for t, (i, _, _) in zip(texts, ROWS) if i is None or i < 11]
    count = Counter(w for t in taught for w in t)
    pairs = Counter(p for t in taught for p in zip(["", *t], t))
    total, distinct = sum(count.values()), len(count)

    def factors(counts):
        return turing([sum(n == r for n in counts.values()) for r in range(1, 7)])

    def kept(n, factor):
        return n * (factor[n] if n <= 5 else 1)

    single, double = factors(count), factors(pairs)
    unknown = max(1 - sum(kept(n, single) for n in count.values()) / total, 1 / (total + 1))
    room = sum(kept(n, single) for n in count.values())
    alone = {w: kept(n, single) / room * (1 - unknown) for w, n in count.items()}
    followers = {c: {w: kept(n, double) for (a, w), n in pairs.items() if a == c} for c in count}

    def chance(context, word):
        seen = followers.get(context)
        if not seen:
            return alone.get(word, unknown)
        left = max(1 - sum(seen.values()) / count[context], 1 / (count[context] + 1))
        if word in seen:
            return seen[word] / sum(seen.values()) * (1 - left)
        return left / (1 - sum(alone[w] for w in seen)) * alone.get(word, unknown)

    for context in count:
        if len(followers[context]) < distinct:
            assert sum(chance(context, w) for w in [*count, "never seen"]) == pytest.approx(1)
    model = katz.train(docs.filter("doc_id is null or doc_id < 11"))
    assert (model.total, model.distinct) == (total, distinct) and (held > 500 or model.buckets > 5)
    found = sorted((r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in katz.score(docs, model).collect())
    want = sorted((len(t), sum(w in count for w in t),
                   sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t),
                   sum(math.log10(chance(c, w)) for c, w in zip(["", *t], t))) for t in texts)
    assert np.allclose(found, want)


def test_grams_at_hand_everywhere_take_little_memory(spark):
    """However many grams there are, those that are broadcast take at most 10 MB, at four numbers each."""
    grams = spark.range(1, 1 << 21).withColumnRenamed("id", "n")
    assert 0 < grams.filter(katz.is_frequent(grams, katz.COMMON)).count() * 4 * 8 <= 10e6


def test_pairs_seen_once_count(spark):
    """A pair seen once scores above the same words in an order never seen."""
    texts = spark.createDataFrame([(0, "red kite over grey mill"), (1, "old kite under grey barn")], "doc_id long, text string")
    asked = spark.createDataFrame([(0, "kite over grey"), (1, "over kite grey")], "doc_id long, text string")
    seen, unseen = (r["score"] for r in katz.score(asked, katz.train(texts)).orderBy("doc_id").collect())
    assert seen > unseen + 0.5


def test_repetition_limits(spark):
    """Each limit rejects a text that the base rules and the other limit let pass; clean texts stay."""
    def text(n, passages):
        own = [f"w{i:04}" for i in range(n)]
        for k, size in enumerate(passages):
            passage = [f"p{k}{i:03}" for i in range(size)]
            own[20 * k + 5:20 * k + 5] = passage
            own += [*passage, f"e{k:04}"]
        return " ".join(own)

    texts = {"short repeats": text(400, [9] * 5), "long repeat": text(1000, [60]), "pasted paragraph": text(820, [90]),
             "clean": text(1000, []), "a refrain": text(1000, [30]), "short and clean": text(40, [])}
    rows = repetition.measure(spark.createDataFrame(list(texts.items()), "name string, text string")).select(
        "name", repetition.base_failed().alias("base"), repetition.kept().alias("kept"),
        repetition.kept(max_covered=1).alias("by_length"), repetition.kept(max_longest=10**9).alias("by_share")).collect()
    assert not any(r["base"] for r in rows)
    assert {r["name"] for r in rows if r["kept"]} == {"clean", "a refrain", "short and clean"}
    assert {r["name"] for r in rows if not r["by_length"]} == {"long repeat", "pasted paragraph"}
    assert {r["name"] for r in rows if not r["by_share"]} == {"short repeats", "pasted paragraph"}


def test_repetition_measures(docs):
    def brute(text):
        w, lines, seen, copies = words(text), (text or "").split("\n"), set(), 0
        grams = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        for line in lines:
            copies += bool(words(line)) and line in seen
            seen.add(line)
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(covered)

    found = repetition.measure(docs).select(*repetition.MEASURES[:5]).collect()
    assert sorted(map(tuple, found)) == sorted(brute(x) for _, x, _ in ROWS)


def test_slots_are_a_permutation_and_shards_hold_them(docs):
    for size in (1, 2, 3, 17, 1000):
        assert sorted(order.permute(np.arange(size), size, 3)) == list(range(size))
    rows = order.write_order(docs, tokenizer_definition(), length=64, shard_slots=16).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows))) and len(rows) > 16
    tokens = Counter()
    for r in rows:
        with open(r["path"].removeprefix("file:"), "rb") as file:
            file.seek(r["offset"])
            tokens.update(np.frombuffer(file.read(128), "<u2")[:r["n_tokens"]].tolist())
    whole = Tokenizer.from_str(tokenizer_definition())
    assert tokens == Counter(t for _, x, _ in ROWS for t in [*whole.encode(x or "", add_special_tokens=False).ids, 1])


def test_fingerprints_and_anchors(spark, docs):
    def brute(text):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64))

    found = np.concatenate([simhash.fingerprints_of(t) for t in slices(pa.array([x for _, x, _ in ROWS]))])
    assert found.tolist() == [brute(x) for _, x, _ in ROWS]

    centres = rng.integers(0, 2**63, 40)
    flips = [sum(1 << int(k) for k in set(rng.integers(0, 64, rng.integers(0, 5)))) for _ in range(400)]
    prints = np.unique(np.array([int(c) ^ f for c, f in zip(np.tile(centres, 10), flips)], np.uint64))
    links = simhash.near_links(spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long"))
    place = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    from crease.llm.components import connected, local_roots
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    want = local_roots(len(prints), near[:, 0], near[:, 1])
    root = {int(x): int(x) for x in prints.view(np.int64)} | dict(map(tuple, connected(links).collect()))
    got = np.array([place[root[int(x)]] for x in prints.view(np.int64)])
    assert len(set(zip(want.tolist(), got.tolist()))) == len(set(want.tolist())) == len(set(got.tolist()))


def test_one_near_copy_stays(docs):
    kept = simhash.drop_near_copies(docs).collect()
    ids = [r["doc_id"] for r in kept]
    assert 1 in ids and 2 not in ids and None in ids and len([i for i in ids if i in (4, 5, 6)]) == 1
    assert {r["text"] for r in kept if r["doc_id"] == 12} == {x for i, x, _ in ROWS if i == 12} and ids.count(12) == 3
    assert kept[0].asDict().keys() == {"doc_id", "text", "source", "taken", "runs"}


def test_archives_round_trip(spark):
    big = "é" * 900_000
    pages = [(3, "http://a.example/ü", big), (1, None, big), (2, "http://b.example/", "x\r\n\r\ny"), (4, "u", None), (5, "u", "")]
    chunks = warc.read_archives(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string")))
    rows = {}
    for r in sorted(chunks.collect(), key=lambda r: r["chunk"]):
        rows.setdefault(r["record_id"], []).append(r)
    assert {k: (v[0]["record_type"], v[0]["refers_to"]) for k, v in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("revisit", 4)}
    assert b"".join(r["data"] for r in rows[1]).decode() == big and len(rows[1]) == 2
    digest = base64.b32encode(hashlib.sha1(big.encode()).digest()).decode()
    assert rows[1][-1]["digest_so_far"] == rows[3][0]["payload_digest"] == digest


def test_quality_finds_held_out_junk(spark):
    good = [made_up(80) for _ in range(120)]
    junk = [" ".join(f"{w}$$$" for w in rng.choice(WORDS, 60)) for _ in range(60)]  # made up to look broken
    texts = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(180) if i % 3], "doc_id long, quality int")
    scores = quality.score_documents(texts, quality.fit_on(texts, labels)).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] < 120) for r in scores if r["doc_id"] % 3 == 0]) > 0.95


def test_quality_learns_from_whole_texts(spark, monkeypatch):
    """Every line of a labelled text teaches the model, however long the text is."""
    taught = []
    monkeypatch.setattr(quality, "fit_field", lambda lines, label: taught.append((np.diff(lines.first).tolist(), len(lines.features))))
    texts = spark.createDataFrame([(1, "a line\n" * 199 + "the end")], "doc_id long, text string")
    quality.fit_on(texts, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert taught == [([200], 200)]


def test_pieces_tile_documents_and_sequences(docs):
    lengths = rng.integers(1, 700, 500)
    cut = packing.harmonic_pack(lengths, 100)
    assert np.array_equal(np.bincount(cut["doc"], cut["length"]), lengths)
    used = np.bincount(cut["sequence"], cut["length"])
    assert used.max() <= 100 and (used < 100).sum() <= 1
    rows = packing.pack_documents(docs, tokenizer_definition(), capacity=64).collect()
    whole = Tokenizer.from_str(tokenizer_definition())
    assert sum(r["length"] for r in rows) == sum(len(whole.encode(x or "", add_special_tokens=False).ids) + 1 for _, x, _ in ROWS)


def test_quotas():
    assert mixing.apportion(np.array([53, 24, 23]), 7, np.array([9, 9, 9])).tolist() == [3, 2, 2]
    assert mixing.apportion(np.array([100, 1]), 10, np.array([4, 9])).tolist() == [4, 6]
    assert mixing.shares([100, 10, 0], [1, 1, 5]) == [80, 30, 0]


def test_mix_meets_targets(docs):
    taken = mixing.take_shares(docs, mixing.word_count(F.col("text")), block_words=4).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in taken if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 4
    assert all(r["taken"] <= 3 * len(words(r["text"])) for r in taken) and len(taken) == len(ROWS)


def test_small_sources_are_taken_from(spark):
    """A source too small for one block gives a part of a block."""
    rows = [(i, "word " * 200, "large") for i in range(20)] + [(20, "one two three", "small"), (21, "four " * 18, "tiny")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r["doc_id"]: (r["taken"], r["target"]) for r in mixing.take_shares(texts, mixing.word_count(F.col("text"))).collect()}
    assert taken[20] == (9, 9) and taken[21] == (54, 54)
    assert Counter(r["doc_id"] for r in mixing.mix_documents(texts).filter("doc_id > 19").collect()) == {20: 3, 21: 3}


def test_repeated_bytes_go(docs):
    texts = [(x or "").encode() for _, x, _ in ROWS]
    windows = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if windows[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want.append((len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    found = repeats.remove_repeats(docs).select("n_bytes", "n_removed", "rest").collect()
    assert sorted((a, b, bytes(c)) for a, b, c in found) == sorted(want)


def test_top_products(spark):
    vectors = rng.normal(size=(300, 8)).round(2).tolist()
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:80])] + [(900, None), (901, [1.0, None]), (902, [math.nan]), (None, [1.0])]
    found = search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    v = np.floor(256 * np.array(vectors + vectors[:80])).astype(int)
    want = []
    for q in range(0, len(v), 50):
        score = v @ v[q]
        want += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate([i for i in np.lexsort((np.arange(len(v)), -score)) if i != q][:5])]
    assert sorted(map(tuple, found.collect())) == want


def test_far_vectors_are_ruled_out_before_they_are_moved():
    """Made-up clusters on a sphere: all good answers lie in the distances kept, most others do not."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    v = (centres[:, None] + 0.05 * rng.normal(size=(20, 100, 16))).reshape(-1, 16)
    v /= np.linalg.norm(v, axis=1)[:, None]
    pivots, queries = v[::100], v[1:2000:100]
    from_pivot = np.linalg.norm(v[:, None] - pivots, axis=2)
    kept = 0
    for q in queries:
        scores = v @ q
        bound = np.sort(scores)[-5:-4]
        low, high = search.worth_searching(np.linalg.norm(q - pivots, axis=1)[None], np.array([2.0]), bound)
        inside = (from_pivot >= low) & (from_pivot <= high)
        assert inside[scores >= bound].all()
        home = from_pivot.argmin(1)
        kept += inside[np.arange(len(v)), home].sum()
    assert kept < 0.15 * len(queries) * len(v)


def test_top_products_of_clusters(spark, monkeypatch):
    """Made-up clusters in many small annuli, most of which no query block is sent to."""
    monkeypatch.setattr(search, "ANNULUS", 8)
    monkeypatch.setattr(search, "QUERY_BLOCK", 3)
    local = np.random.default_rng(4)
    v = (local.normal(size=(30, 6))[:, None] + 0.02 * local.normal(size=(30, 20, 6))).reshape(-1, 6)
    found = search.top_products(spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * v).astype(int)
    want = []
    for q in range(0, len(v), 50):
        score = whole @ whole[q]
        want += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate([i for i in np.lexsort((np.arange(len(v)), -score)) if i != q][:5])]
    assert sorted(map(tuple, found.collect())) == want
