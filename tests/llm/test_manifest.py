"""The Merkle manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from crease.llm import manifest
from crease.llm.queries import dataset_manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and per node what stands before and after it on each level."""
    steps = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                sides = "".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])
                for leaf in below[i]:
                    steps[leaf].append(sides)
        nodes, below = [h(*[nodes[i] for i in run]) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], steps


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """doc_id to the whole result row, for (doc_id, source, lang, n_chars, text)."""
    by_source: dict = {}
    for row in sorted(rows):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([h(*map(field, row)) for row in by_source[s]]) for s in order]
    root, top = tree([t[0] for t in trees])
    found = {}
    for s, (subroot, steps), above in zip(order, trees, top):
        for row, own in zip(by_source[s], steps):
            leaf = node = h(*map(field, row))
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                node = h(*map(field, row[:4]), field("".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])))
            for before, after in own + above:
                node = h(before, node, after)
            found[row[0]] = (row[0], leaf, subroot, root, h(*[a + b for a, b in own + above]), node, node == root)
    return found


def written(spark, rows, folder) -> str:
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5).write.parquet(
        f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 1, "b": 16, "": 17}, {None: 256, "a": 257, "é": 700, "z": 2}])
def test_witnesses_equal_a_tree_built_by_level(spark, tmp_path, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 7
            rows.append((i, source, None if i % 3 else "en", i, [None, "", "Stone été", "plain", "X" * 5000][i % 5]))
    got = {r[0]: tuple(r) for r in dataset_manifest(spark, written(spark, rows, tmp_path)).collect()}
    assert got == expected(rows)


def test_upper_blocks_and_many_sources(spark, tmp_path):
    """More sources than one block of the top tree takes."""
    rows = [(i, f"s{i % 300}", "en", i, f"Text {i}") for i in range(900)]
    got = {r[0]: tuple(r) for r in dataset_manifest(spark, written(spark, rows, tmp_path)).collect()}
    assert got == expected(rows)


def test_documents_of_the_test_data(spark):
    folder = data_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    assert {r[0]: tuple(r) for r in dataset_manifest(spark, folder).collect()} == expected(rows)


def test_repeated_rows_keep_a_witness_each(spark):
    """Equal rows, null keys and columns named like the result's."""
    rows = spark.createDataFrame([(1, None, "x")] * 40 + [(None, "a", "x")] * 3, "root long, steps string, leaf string")
    found = manifest.build_manifest(rows, F.col("steps"), F.col("root"), manifest.digest(F.col("root"), F.col("leaf")))
    assert found.count() == 43
    assert found.filter(manifest.folded(F.col("leaf"), F.col("steps")) == F.col("root")).count() == 43
    assert manifest.build_manifest(rows.limit(0), F.col("steps"), F.col("root"), F.lit("x")).count() == 0
