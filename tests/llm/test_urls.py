"""URL rules against a plain scan of all rules."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import urls
from crease.llm.queries import URL_RULES, judged_urls
from tests.conftest import data_dir


def judged(url: str | None, rules: list[tuple]) -> tuple:
    host = path = ""
    if url and "://" in url:
        host, path, _ = re.fullmatch(r"([^/?#]*)([^?#]*)(.*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_pages_of_the_test_data(spark):
    for folder in ("sf0.01", "odd"):
        rows = spark.read.parquet(data_dir(f"{folder}/pages.parquet")).select("page_id", "url").collect()
        got = sorted(map(tuple, judged_urls(spark, data_dir(folder)).collect()), key=str)
        assert got == sorted([(i, *judged(url, URL_RULES)) for i, url in rows], key=str)


@pytest.mark.parametrize("least_bits", [urls.LEAST_BITS_PER_KEY, 1])
def test_many_rules(spark, monkeypatch, least_bits):
    """Made-up URLs and rules, odd ones too; narrow filters need many levels and stay exact."""
    monkeypatch.setattr(urls, "LEAST_BITS_PER_KEY", least_bits)
    rng = np.random.default_rng(8)
    label = lambda: "abcdeé"[rng.integers(6)] * int(rng.integers(1, 3))
    host = lambda: ".".join(label() for _ in range(rng.integers(1, 5)))
    path = lambda: "".join("/" + label() for _ in range(rng.integers(0, 4)))
    rules = list({(h, p): (h, p, v) for h, p, v in [(host(), path(), "allow" if rng.random() < .4 else "block") for _ in range(400)]}.values())
    found = [f"http{'s' * int(rng.integers(2))}://{host()}{path()}{rng.choice(['', '/', '?a://b/c', '#x/y'])}" for _ in range(3000)]
    found += [None, "", "no scheme", "http://", "http://?q", "HTTP://A.B/a", "x://a..b/", "http://a.b\n/a\nb#", "u://" + "a." * 3000 + "b/" + "a" * 9000]
    pages = spark.createDataFrame([(u, "own", "own") for u in found * 2], "url string, host string, verdict string").repartition(4)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = urls.judge_urls(pages, F.col("url"), table).select("record.url", "host", "path", "rule", "verdict").collect()
    assert len(got) == 2 * len(found)
    for row in got:
        assert tuple(row)[1:] == judged(row.url, rules)
    assert urls.judge_urls(pages.limit(0), F.col("url"), table).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, F.col("url"), table.limit(0)).collect()} == {"allow"}
