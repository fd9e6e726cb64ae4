"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe its characters and words
and those of the lines before and after it; neighbouring labels are tied by
transition weights.  Forward and backward passes give each line's chance of
being good, and the document's score is their mean, weighted by line length.

The field is fitted on labelled documents, whose lines all carry the
document's label: on all of them up to ``FIT_DOCUMENTS``, else on that many,
chosen by a hash of the id.  Each is learned from whole.

Null and empty texts are one empty line.  Repeated rows are scored each.  An
empty table gives an empty result; without any label all scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import keeps_columns
from crease.llm.text import Texts, slices, word_hashes, word_spans

FIT_DOCUMENTS = 4000
STEPS = 200
PENALTY = 1e-4
KEEP_FROM = 0.3

# Kinds of bytes whose share of a line is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"/@=_~^\\{}[]()+\"'`-",
         bytes(range(128, 256))]
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _number, _bytes in enumerate(KINDS):
    KIND_OF[list(_bytes)] = _number
N_OWN = 2 * len(KINDS) + 14


@dataclass
class Lines:
    """Lines of several texts: features, length in bytes, and per text its first line (one more at the end)."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def lines_of(texts: Texts) -> Lines:
    """Cut texts into lines and describe them."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([breaks + 1, texts.offsets[:-1]]), kind="stable")
    text_of_break = np.searchsorted(texts.offsets, breaks, "right") - 1
    first = np.concatenate([[0], np.cumsum(1 + np.bincount(text_of_break, minlength=len(texts.offsets) - 1))])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.empty(first[-1], np.int64)
    ends = np.empty(first[-1], np.int64)
    order = np.arange(len(breaks)) + text_of_break  # the line that each break ends
    starts[first[:-1]] = texts.offsets[:-1]
    starts[order + 1] = breaks + 1
    ends[first[1:] - 1] = texts.offsets[1:]
    ends[order] = breaks
    length = ends - starts

    size = np.maximum(length, 1)
    own = np.zeros((len(starts), N_OWN), np.float32)
    kind = KIND_OF[texts.data]
    for k in range(len(KINDS)):
        places = np.flatnonzero(kind == k)
        share = (np.searchsorted(places, ends) - np.searchsorted(places, starts)) / size
        own[:, 2 * k], own[:, 2 * k + 1] = share, share > 0.04
    word_start, word_end, _ = word_spans(texts)
    a, b = np.searchsorted(word_start, starts), np.searchsorted(word_start, ends)
    words = b - a
    hashes = word_hashes(texts.data, word_start, word_end, lower=True)
    sizes = word_end - word_start

    def share_of(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return (total[b] - total[a]) / np.maximum(words, 1)

    line_of_word = np.repeat(np.arange(len(starts)), words)
    known = np.lexsort((hashes, text[line_of_word]))
    again = np.zeros(len(hashes), bool)
    again[known[1:]] = (hashes[known[1:]] == hashes[known[:-1]]) & (np.diff(text[line_of_word[known]]) == 0)
    total = np.concatenate([[0], np.cumsum(hashes * (2 * np.arange(len(hashes), dtype=np.uint64) + np.uint64(1)))])
    weight = np.concatenate([[0], np.cumsum(hashes)])
    line_hash = (total[b] - total[a]) - np.uint64(2) * a.astype(np.uint64) * (weight[b] - weight[a])
    seen = np.lexsort((np.arange(len(starts)), line_hash, text))
    copied = np.zeros(len(starts), bool)
    copied[seen[1:]] = (line_hash[seen[1:]] == line_hash[seen[:-1]]) & (np.diff(text[seen]) == 0) & (words[seen[1:]] > 0)
    stutter = share_of(np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)])
    text_words = np.bincount(text, weights=words, minlength=len(first) - 1)[text]
    repeated = share_of(again)
    extra = [words == 0, np.log1p(words) / 5, share_of(sizes <= 3), share_of(sizes >= 12), share_of(sizes) / 10,
             repeated, repeated > 0.7, copied, text_words < 10, text_words < 30, np.log1p(text_words) / 8,
             share_of(sizes == 1), stutter, stutter > 0.2]
    own[:, 2 * len(KINDS):] = np.stack(extra, 1)

    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return Lines(np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], 1), length, first)


def marginals(unary: np.ndarray, ties: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and expected transitions per (label, next label).

    ``unary`` is the line's log-odds of being good, ``ties`` the 2 x 2 log
    weights.  All texts step together, the longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    good = 0.5 + 0.5 * np.tanh(np.clip(unary, -30, 30) / 2)
    emit = np.stack([1 - good, good], 1) + 1e-13
    tie = np.exp(ties)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for step, n in enumerate(active):
        at = start[:n] + step
        now = emit[at] * (forward[at - 1] @ tie) if step else emit[at]
        forward[at] = now / now.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for step in range(len(active) - 1, 0, -1):
        at = start[:active[step]] + step
        ahead = emit[at] * backward[at]
        back = ahead @ tie.T
        scale = 1 / (forward[at - 1] * back).sum(1, keepdims=True)
        pairs += tie * (forward[at - 1].T @ (ahead * scale))
        backward[at - 1] = back / back.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), pairs


@dataclass
class LineField:
    """Weights of the features and of neighbouring labels."""

    weights: np.ndarray
    ties: np.ndarray

    def scores(self, lines: Lines) -> np.ndarray:
        chance, _ = marginals(lines.features @ self.weights, self.ties, lines.first)
        length = lines.length + 1.0
        return np.add.reduceat(chance * length, lines.first[:-1]) / np.add.reduceat(length, lines.first[:-1])


def fit_field(lines: Lines, label: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> LineField:
    """Maximise the likelihood of the line labels by Adam steps on the whole sample."""
    n, width = lines.features.shape
    parameters = np.zeros(width + 4)
    if not n:
        return LineField(parameters[:width], parameters[width:].reshape(2, 2))
    text = np.repeat(np.arange(len(label)), np.diff(lines.first))
    y = label[text].astype(float)
    counts = np.diff(lines.first)
    steps_in = np.array([[(counts - 1)[label == 0].sum(), 0], [0, (counts - 1)[label == 1].sum()]], float)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        chance, pairs = marginals(lines.features @ parameters[:width], parameters[width:].reshape(2, 2), lines.first)
        slope = np.concatenate([lines.features.T @ (y - chance), (steps_in - pairs).ravel()]) / n - penalty * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        parameters += 0.1 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(parameters[:width], parameters[width:].reshape(2, 2))


def fit_on(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> LineField:
    """Fit on the labelled documents (doc_id, quality 0 or 1), at most so many."""
    chosen = (labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).withColumnRenamed("doc_id", "label_id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                lines = lines_of(texts)
                own = [lines.features[a:b].astype("<f4").tobytes() for a, b in zip(lines.first, lines.first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(own)), pa.array(own, pa.binary())],
                                                 ["quality", "features"])

    rows = (docs.select("doc_id", F.col("text").cast("string")).join(chosen, F.col("doc_id") == F.col("label_id"))
            .select(F.col("quality").cast("int"), "text").mapInArrow(describe, "quality int, features binary").collect())
    width = 3 * N_OWN + 1
    features = [np.frombuffer(r["features"], "<f4").reshape(-1, width) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(x) for x in features])]).astype(np.int64)
    return fit_field(Lines(np.concatenate([*features, np.zeros((0, width), np.float32)]), np.zeros(0), first),
                     np.array([r["quality"] for r in rows]))


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """docs with ``score``, from 0 to 1; a column of that name is replaced."""
    kept = [c for c in docs.columns if c != "score"]
    names = [f"c{i}" for i in range(len(kept))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [field.scores(lines_of(texts)) for texts in slices(batch.column(0))]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate(found))], [*names, "score"])

    kinds = "".join(f"{n} {docs.schema[c].dataType.simpleString()}, " for n, c in zip(names, kept))
    rows = docs.select(F.col("text").cast("string").alias("own_text"), *[F.col(c).alias(n) for n, c in zip(names, kept)])
    out = rows.mapInArrow(score, kinds + "score double")
    return out.select(*[F.col(n).alias(c) for n, c in zip(names, kept)], "score")


@keeps_columns("doc_id", "text")
def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose score reaches keep_from."""
    return score_documents(docs, fit_on(docs, labels)).filter(F.col("score") >= keep_from).select(*docs.columns)
