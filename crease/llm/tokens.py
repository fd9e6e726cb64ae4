"""Token ids of whole texts, fast on text that repeats its words.

The tokenizer must treat words (runs without white space) apart from each
other, as those do that drop white space and mark word ends.  Then a text's
ids are those of its words in turn.  A worker keeps the ids of words it has met;
when they become too many, it goes on with those that occurred again and again.
"""

from __future__ import annotations

import json
import string
import unicodedata
from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from crease.llm.text import IS_SPACE, LOWER, Texts, word_hashes, word_spans

MAX_WORDS = 600_000
IS_PUNCTUATION = np.zeros(256, bool)
IS_PUNCTUATION[[*string.punctuation.encode()]] = True
IS_PLAIN = np.zeros(256, bool)
IS_PLAIN[[*(string.ascii_letters + string.digits).encode()]] = True
# In UTF-8, byte C3 with one of these is a letter from À to ÿ.
AFTER_C3 = np.zeros(256, bool)
AFTER_C3[0x80:0xC0] = True
AFTER_C3[[0x97, 0xB7]] = False


def parted(texts: Texts) -> Texts:
    """The texts with A-Z as a-z and a space before punctuation that ends a word.

    Punctuation that ends a word after a letter or digit is a piece of its own
    to the tokenizer, so it is set apart; words that may hold a special token
    stay whole.
    """
    data, offsets = LOWER[texts.data], texts.offsets
    letter = IS_PLAIN[data]
    letter[1:] |= AFTER_C3[data[1:]] & (data[:-1] == 0xC3)
    punctuation = IS_PUNCTUATION[data]
    at = np.flatnonzero(letter[:-1] & punctuation[1:]) + 1
    other = np.append(np.flatnonzero(~punctuation), len(data))
    after = other[np.searchsorted(other, at)]
    text_end = offsets[np.minimum(np.searchsorted(offsets, at, "right"), len(offsets) - 1)]
    ends_word = (after >= text_end) | IS_SPACE[data[np.minimum(after, len(data) - 1)]]
    at = at[ends_word & ~np.isin(at, offsets)]
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    if len(special) and len(at):
        spaces = np.append(-1, np.flatnonzero(IS_SPACE[data]))
        word = spaces[np.searchsorted(spaces, at) - 1]
        at = at[np.searchsorted(special, word) == np.searchsorted(special, at)]
    return Texts(texts.first, texts.last, np.insert(data, at, 32), offsets + np.searchsorted(at, offsets))


class WordTokenizer(dict):
    """Maps the 64-bit hash of a word to its number; ``ids`` turns texts into token ids."""

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        self.whole = Tokenizer.from_str(definition)
        self.plain = Tokenizer.from_str(json.dumps(parts | {"normalizer": None}))
        suffix = parts["model"].get("end_of_word_suffix") or ""
        vocabulary = self.whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        self.starts, self.lengths, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.pool = np.zeros(0, np.uint32)

    def forget_rare(self) -> None:
        """Keep the most used words, at most half of what there is room for."""
        uses = np.sort(self.uses)[::-1]
        least = max(2, int(uses[MAX_WORDS // 2]) + 1) if len(uses) > MAX_WORDS // 2 else 2
        kept = self.uses >= least
        numbers = np.cumsum(kept) - 1
        words = [(w, numbers[i]) for w, i in self.items() if kept[i]]
        self.clear()
        self.update((w, int(i)) for w, i in words)
        lengths = self.lengths[kept]
        ends = np.cumsum(lengths)
        self.pool = self.pool[np.repeat(self.starts[kept] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
        self.starts, self.lengths, self.uses = ends - lengths, lengths, self.uses[kept] // 2

    def __missing__(self, word: int) -> int:
        self[word] = number = len(self)
        return number

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in some order, and where each word's begin and how many they are.

        Lower-case words of letters alone are one piece each, so many go in one call.
        """
        simple = [i for i, w in enumerate(words)
                  if w.isalpha() and w == w.lower() and (w.isascii() or unicodedata.is_normalized("NFC", w))]
        if not self.ends_word.any():
            simple = []
        lines = [" ".join([words[i] for i in simple[k:k + 100]]) for k in range(0, len(simple), 100)]
        ids = [e.ids for e in self.plain.encode_batch_fast(lines, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), np.uint32)
        ends = np.flatnonzero(self.ends_word[flat]) + 1
        if len(ends) != len(simple):
            raise ValueError("the tokenizer does not keep words apart")
        others = np.setdiff1d(np.arange(len(words)), simple)
        ids = [e.ids for e in self.whole.encode_batch_fast([words[i] for i in others], add_special_tokens=False)]
        more = np.fromiter(map(len, ids), np.int64, len(ids))
        order = np.concatenate([np.array(simple, np.int64), others])
        stops = np.concatenate([ends, len(flat) + np.cumsum(more)])
        starts, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[order] = np.concatenate([[0], stops[:-1]])[:len(stops)]
        lengths[order] = np.diff(stops, prepend=0)
        return np.concatenate([flat, np.fromiter(chain.from_iterable(ids), np.uint32)]), starts, lengths

    def _learn(self, new: list[bytes]) -> None:
        """Tokenize words that got their numbers last."""
        flat, starts, lengths = self._encode([w.decode("utf-8") for w in new])
        self.starts = np.concatenate([self.starts, len(self.pool) + starts])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.pool = np.concatenate([self.pool, flat])

    def _numbers(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of all texts, and each text's first word (one more at the end)."""
        if len(self) > MAX_WORDS:
            self.forget_rare()
        texts = parted(texts)
        starts, ends, first = word_spans(texts)
        place, words = pd.factorize(word_hashes(texts.data, starts, ends))
        at = np.zeros(len(words), np.int64)
        at[place[::-1]] = np.arange(len(place))[::-1]  # the first of equal words is written last
        numbers = np.fromiter(map(self.__getitem__, words.tolist()), np.int64, len(words))
        new = at[numbers >= len(self.starts)]
        if len(new):
            raw = texts.data.tobytes()
            self._learn([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        numbers = numbers[place]
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        return numbers, first

    def counts(self, texts: Texts) -> np.ndarray:
        """How many ids each text has."""
        number, first = self._numbers(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.lengths[number])])[first])

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        number, first = self._numbers(texts)
        lengths = self.lengths[number]
        ends = np.cumsum(lengths)
        ids = self.pool[np.repeat(self.starts[number] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
        return ids, np.diff(np.concatenate([[0], ends])[first])


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(definition: str) -> WordTokenizer:
    """This process's tokenizer of that definition."""
    if definition not in _tokenizers:
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]
