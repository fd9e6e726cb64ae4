"""Quality rules on repetition inside a text, by suffix arrays over its words.

The suffixes of all texts of a slice are sorted at once, by one word, then by
two, four and so on, each time only those that still tie.  Neighbours in that
order share their longest common prefix, which the ranks of the rounds give
without looking at words again.  Stretches of neighbours that share at least
``least`` words are the repeated passages; the union of their places covers
the text's repeated part.

A text fails if that part holds too large a share of the characters of its
words, or if one passage that stands twice is too long.  Base rules come
first: at least ten words, and at most a fifth of them in repeated passages.
The limits lie below that: 15 % of the characters, usual for repeats of five
words or more, and 50 words, a paragraph, which prose hardly ever says twice.

Null and empty texts have no words and fail.  Repeated rows are judged each.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.text import IS_SPACE, Texts, mix, prefix_hashes, slices, substring_hashes, word_spans

LEAST_WORDS = 5
MAX_COVERED = 0.15
MAX_LONGEST = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WORD_CHARACTERS = ~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80)  # bytes that begin a character of a word

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeat_chars", "longest_repeat")


def longest_matches(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """For every word, how many words from it on also start elsewhere in its text; 0 if fewer than least.

    ``words`` are word hashes, ``first`` each text's first word (one more at the end).
    """
    n = len(words)
    match = np.zeros(n, np.int64)
    if n < least:
        return match
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    order = np.argsort(mix(words + mix(text.astype(np.uint64))))
    key = mix(words + mix(text.astype(np.uint64)))[order]
    opens = np.append(True, key[1:] != key[:-1])
    rank = np.zeros(n + 1, np.int64)  # 0 stands for the end of the text
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0)) + 1
    levels, size = [rank.copy()], 1
    while True:
        slots = np.flatnonzero(~opens | np.append(~opens[1:], False))  # places in the order that still tie
        if not len(slots):
            break
        place = order[slots]
        ahead = np.where(place + size < end[place], rank[np.minimum(place + size, n)], 0)
        key = rank[place] * (n + 2) + ahead
        by = np.argsort(key)
        order[slots], key = place[by], key[by]
        opens[slots] = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(opens[slots], slots, 0)) + 1
        levels.append(rank.copy())
        size *= 2

    a, b = order[:-1], order[1:]
    if len(levels) > 2:  # equal in the first four words
        near = levels[2][a] == levels[2][b]
        a, b = a[near], b[near]
    else:
        a = b = a[:0]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < end[a]) & (y < end[b])
        common += np.where(inside & (levels[k][np.minimum(x, n)] == levels[k][np.minimum(y, n)]), 1 << k, 0)
    common[common < least] = 0
    np.maximum.at(match, a, common)
    np.maximum.at(match, b, common)
    return match


def measures_of(texts: Texts, least: int = LEAST_WORDS) -> dict[str, np.ndarray]:
    """MEASURES of every text."""
    starts, ends, first = word_spans(texts)
    n_texts, n = len(first) - 1, len(starts)
    prefix = prefix_hashes(texts.data)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    match = longest_matches(substring_hashes(prefix, starts, ends), first, least)
    at = np.flatnonzero(match)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + match[at], -1)
    covered = np.cumsum(change)[:n] > 0
    characters = np.concatenate([[0], np.cumsum(WORD_CHARACTERS[texts.data], dtype=np.int64)])
    longest = np.zeros(n_texts, np.int64)
    np.maximum.at(longest, np.searchsorted(first, at, "right") - 1, match[at])

    breaks = np.flatnonzero(texts.data == 10)
    line = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    line = line[line < len(texts.data)]
    stop = np.minimum(np.append(line[1:], len(texts.data)), len(texts.data))
    stop = np.where(texts.data[np.maximum(stop, 1) - 1] == 10, stop - 1, stop) if len(line) else stop
    worded = np.searchsorted(starts, line) < np.searchsorted(starts, stop)
    line, stop = line[worded], stop[worded]
    text = np.searchsorted(texts.offsets, line, "right") - 1
    name = substring_hashes(prefix, line, stop)
    order = np.lexsort((name, text))
    again = (np.diff(name[order]) == 0) & (np.diff(text[order]) == 0)
    copies = np.bincount(text[order[1:]][again], minlength=n_texts)
    return dict(zip(MEASURES, (
        np.diff(first), np.diff(characters[texts.offsets]), per_text(SYMBOLS[texts.data], texts.offsets), copies,
        per_text(covered, first), per_text((characters[ends] - characters[starts]) * covered, first), longest)))


def measure(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """docs without ``text``, with the MEASURES of each; columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in (*MEASURES, "text")]
    names = [f"c{i}" for i in range(len(kept))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures_of(texts, least) for texts in slices(batch.column(0))]
            if found:
                columns = [pa.array(np.concatenate([f[m] for f in found]).astype(np.int64)) for m in MEASURES]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], [*names, *MEASURES])

    kinds = [f"{n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(names, kept)]
    out = (docs.select(F.col("text").cast("string"), *[F.col(c).alias(n) for n, c in zip(names, kept)])
           .mapInArrow(run, ", ".join(kinds + [f"{m} long" for m in MEASURES])))
    return out.select(*[F.col(n).alias(c) for n, c in zip(names, kept)], *MEASURES)


def base_failed() -> Column:
    """Too few words, or too many in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def kept(max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> Column:
    """The verdict over the measures."""
    return (~base_failed() & (F.col("n_repeat_chars") <= max_covered * F.col("word_chars"))
            & (F.col("longest_repeat") <= max_longest))
