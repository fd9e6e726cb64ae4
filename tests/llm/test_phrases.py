"""Collocations against counters over all phrases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import phrases
from crease.llm.queries import collocations
from tests.conftest import data_dir


def expected(rows: list[tuple], least: int, most: int) -> list[tuple]:
    """Ranked phrases of (lang, text) rows, by counting every run of words."""
    count: dict[str, Counter] = {}
    for lang, text in rows:
        c = count.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = tuple(re.findall(r"[^\x20\x09]+", piece))
            c[()] += len(w)
            c.update(w[i:i + k] for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, c in count.items():
        chosen = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in chosen.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        found = []
        for p, a in chosen.items():
            if 100 * inside[p] >= 100 * a:
                continue
            score, _, left, right = min((1000 * a * c[()] // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, c[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [1 << 20, 40])
def test_phrases_equal_counters(spark, monkeypatch, held):
    """Made-up texts with odd gaps, ends of pieces, nulls and languages that share words."""
    monkeypatch.setattr(phrases, "HELD_ENTRIES", held)
    monkeypatch.setattr(phrases, "HELD_TOKENS", held)
    rng = np.random.default_rng(3)
    words = ["The", "old", "mill", "été", "a-b", "of", "stone", "Ñu", " x", "#1", "en", "fr"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " \x0b", "!?"]
    rows = [(lang, "".join(w + g for w, g in zip(rng.choice(words, n), rng.choice(gaps, n))))
            for lang, n in [("en", 900), ("fr", 20), ("en", 50), ("fr", 700), (None, 400), ("", 60), ("en", 1), ("de", 3000)]]
    rows += [("en", "The old mill of stone")] * 30 + [("en", None), ("xx", ""), ("xx", " . "), ("fr", "seul")]
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "lang string, text string, n long, phrase string").repartition(3)
    found = phrases.best_phrases(phrases.score_phrases(docs, least=5), 40)
    got = sorted(tuple(r) for r in found.select("language", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got == expected(rows, 5, 40)
    assert phrases.score_phrases(docs.limit(0)).count() == 0


def test_products_past_64_bits(spark):
    score = spark.range(1).select(F.lit(4 * 10**12).alias("a"), F.lit(9 * 10**12).alias("n"), F.lit(5 * 10**12).alias("l"), F.lit(7 * 10**12).alias("r"))
    assert score.select(phrases.lift()).first()[0] == 1000 * 4 * 9 * 10**24 // (5 * 7 * 10**24)


def test_documents_of_the_test_data(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(tuple(r) for r in collocations(spark, folder).collect()) == expected(rows, 100, 2000)
