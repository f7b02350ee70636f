"""Encode many texts with a ``tokenizers`` file, encoding each distinct word once.

Both kinds of tokenizer split a text before merging, and never merge across a
single space or line break between two words.  A text therefore encodes to its
words' ids, one after another.  Texts with other runs of white space, or with one
of the file's special tokens, are encoded whole, so the ids are always those of the
library.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from tablefit.llm.batches import ranges

# Beyond 699,050 words the dictionary would take twice the memory.
_CACHED, _KEPT = 690_000, 1 << 18
_MARK, _JOINED = "~", 500
_LATIN = "".join(map(chr, range(256)))


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _ignores_case(tokenizer: Tokenizer) -> bool:
    """Whether texts of Latin-1 characters have the ids of their lower case."""
    normal = tokenizer.normalizer
    return normal is not None and all(normal.normalize_str(c) == normal.normalize_str(c.lower()) for c in _LATIN)


def _last_ids(tokenizer: Tokenizer) -> np.ndarray | None:
    """For each id, whether it ends a run of letters or a mark after one, if the file has ids for that."""
    suffix, vocabulary = getattr(tokenizer.model, "end_of_word_suffix", None), tokenizer.get_vocab()
    if not suffix or not all(c + suffix in vocabulary for c in ByteLevel.alphabet()):
        return None
    if any(len(tokenizer.pre_tokenizer.pre_tokenize_str(c + end)) != 2 for c in _LATIN if c.isalpha() for end in ".,"):
        return None
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return last


class _LetterRuns:
    """Encodes texts of Latin-1 words in the model's own alphabet, which spares them the file's patterns.

    The words must be letters, with a full stop or comma at their end at most.
    """

    def __init__(self, tokenizer: Tokenizer):
        bytes_of = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        text = "".join(c for c in _LATIN if c.isalpha() and c == c.lower())
        mapped = bytes_of(text)[0][0]
        # Most bytes stand for themselves, as characters of Latin-1.
        self._others = {own: other for own, other in zip(text.encode().decode("latin-1"), mapped, strict=True) if own != other}
        found = tokenizer.pre_tokenizer.pre_tokenize_str(f"{text}.")
        self.usable = tokenizer.normalizer.normalize_str(text) == text and [part for part, _ in found] == [mapped, "."]
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = WhitespaceSplit()

    def _mapped(self, text: str) -> str:
        text = text.lower().encode().decode("latin-1")
        for own, other in self._others.items():
            text = text.replace(own, other)
        return text.replace(".", " .").replace(",", " ,")

    def encode(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast([self._mapped(t) for t in texts], add_special_tokens=False)


class _Numbers(dict):
    """Numbers each new word and remembers it until it is encoded."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class _Growing:
    """An array with room for more, so that few additions copy it."""

    def __init__(self, kind: type):
        self._room, self._size = np.empty(1 << 10, kind), 0

    @property
    def held(self) -> np.ndarray:
        return self._room[: self._size]

    def extend(self, more: np.ndarray) -> None:
        size = self._size + len(more)
        if size > len(self._room):
            room = np.empty(size * 3 // 2, self._room.dtype)
            room[: self._size] = self.held
            self._room = room
        self._room[self._size : size] = more
        self._size = size

    def cut(self, size: int) -> None:
        self._size = size


class CachedTokenizer:
    """A tokenizer file, with the ids of the words met so far.

    ``spaces_count`` tells whether white space gets ids of its own.
    """

    def __init__(self, path: str, spaces_count: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.model._resize_cache(0)  # each word is encoded once, so the model's own cache only costs time
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._joinable = not spaces_count and not any(len(s.split()) > 1 for s in self._special)  # two words never make a special token
        self._spaces_count = spaces_count
        self._lower = self._joinable and _ignores_case(self._tokenizer)
        self._last = _last_ids(self._tokenizer) if self._joinable else None
        self._letters = _LetterRuns(self._tokenizer) if self._lower and self._last is not None else None
        # Words with white space of their own begin with it.
        self._between = f" {_MARK}" if spaces_count else f" {_MARK} "
        self._mark = self._tokenizer.encode(self._between, add_special_tokens=False).ids[0]
        self._numbers = _Numbers()
        self._ids, self._begins, self._sizes = _Growing(np.uint32), _Growing(np.int64), _Growing(np.int64)

    def _forget(self) -> None:
        """Drop all words but the first ones met, among which are most of the frequent ones."""
        known, self._numbers = self._numbers, _Numbers()
        self._numbers.update(islice(known.items(), _KEPT))
        self._begins.cut(_KEPT)
        self._sizes.cut(_KEPT)
        self._ids.cut(int((self._begins.held + self._sizes.held).max()))

    def _plain(self, word: str) -> bool:
        """Whether the word, led by its separator, can stand alone."""
        word = word[1:]
        return bool(word) and not word[0].isspace() and not word[-1].isspace()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids, one word after another, and the number of each word's ids.

        Words are encoded as one text with a mark between them, which costs half
        as much as a list of short texts.
        """
        if not any(_MARK in w for w in words):
            texts = [self._between.join([*words[i : i + _JOINED], ""]) for i in range(0, len(words), _JOINED)]
            parts = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in parts]) if parts else np.zeros(0, np.uint32)
            marks = ids == self._mark
            if np.count_nonzero(marks) == len(words):
                return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1
        each = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)

    def _encode_by_ends(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same where ids tell where letters end, which spares most words their places in the text."""
        # Runs of letters and marks that each word has at least; other words have none here.
        parts = np.array([1 if w.isalpha() else 2 if w[-1:] in (".", ",") and w[:-1].isalpha() else 0 for w in words], np.int64)
        simple = np.flatnonzero(parts)
        joined = [words[i] for i in simple.tolist()]
        texts = [" ".join(joined[i : i + _JOINED]) for i in range(0, len(joined), _JOINED)]
        if self._letters and self._letters.usable and all(_is_latin(t) for t in texts):
            found = self._letters.encode(texts)
        else:
            found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in found)])
        ends = np.flatnonzero(self._last[ids]) + 1
        if len(ends) != parts.sum():
            return self._encode_joined(words)
        others = np.flatnonzero(parts == 0)
        sizes = np.zeros(len(words), np.int64)
        sizes[simple] = np.diff(ends[np.cumsum(parts[simple]) - 1], prepend=0)
        if not len(others):
            return ids, sizes
        other_ids, sizes[others] = self._encode_joined([words[i] for i in others.tolist()])
        begins = np.zeros(len(words), np.int64)
        for rows, first in ((simple, 0), (others, len(ids))):
            begins[rows] = first + np.cumsum(sizes[rows]) - sizes[rows]
        return np.concatenate([ids, other_ids])[ranges(begins, sizes)], sizes

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same where white space gets no ids: each id's place in the text tells its word."""
        parts = [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]
        found = self._tokenizer.encode_batch([" ".join(p) for p in parts], add_special_tokens=False)
        sizes = []
        for part, encoded in zip(parts, found, strict=True):
            lengths = np.fromiter(map(len, part), np.int64, len(part)) + 1
            places = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
            own = np.searchsorted(np.cumsum(lengths) - lengths, places, "right") - 1
            if (np.diff(own) < 0).any():
                return self._encode_words(words)
            sizes.append(np.bincount(own, minlength=len(part)))
        return np.concatenate([np.array(e.ids, np.uint32) for e in found]), np.concatenate(sizes)

    def _learn(self) -> None:
        new, self._numbers.new = self._numbers.new, []
        if not new:
            return
        if self._spaces_count:
            stand = np.array([self._plain(w) for w in new])
            texts = [w if alone else "" for w, alone in zip(new, stand.tolist(), strict=True)]
        else:
            texts = list(new)
        first = "\0" if self._spaces_count else _MARK
        rare = [i for i, w in enumerate(new) if _MARK in w or w[:1] == first]
        for i in rare:
            texts[i] = ""
        encode = self._encode_words if not self._joinable else self._encode_joined if self._last is None else self._encode_by_ends
        ids, sizes = encode(texts)
        if rare:
            own, own_sizes = self._encode_words([new[i].removeprefix("\0") if self._spaces_count else new[i] for i in rare])
            begins = np.cumsum(sizes) - sizes
            begins[rare] = len(ids) + np.cumsum(own_sizes) - own_sizes
            sizes[rare] = own_sizes
            ids = np.concatenate([ids, own])
        else:
            begins = np.cumsum(sizes) - sizes
        begins += len(self._ids.held)
        if self._spaces_count:
            sizes[~stand] = -1
        self._ids.extend(ids)
        self._begins.extend(begins)
        self._sizes.extend(sizes)

    def _folded(self, text: str) -> str:
        """The text in lower case if that surely has the same ids: words then differ less often."""
        return text.lower() if _is_latin(text) else text

    def _words(self, text: str) -> list[str]:
        if not self._spaces_count:
            return text.replace("\n", " ").split(" ")
        # Each word keeps the separator before it; the first gets a mark instead.
        return ("\0" + text.replace(" ", "\1 ").replace("\n", "\1\n")).split("\1") if "\1" not in text else ["\0"]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        if len(self._numbers) > _CACHED:
            self._forget()
        number = self._numbers.__getitem__
        folded = [self._folded(t) for t in texts] if self._lower else texts
        whole = [any(s in t or s in f for s in self._special) for t, f in zip(texts, folded, strict=True)]
        words = [[] if w else self._words(f) for f, w in zip(folded, whole, strict=True)]
        numbers = [np.fromiter(map(number, w), np.int64, len(w)) for w in words]
        self._learn()
        found = []
        for text, own, alone in zip(texts, numbers, whole, strict=True):
            sizes = self._sizes.held[own]
            if alone or len(sizes) and sizes.min() < 0:
                found.append(np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
            else:
                found.append(self._ids.held[ranges(self._begins.held[own], sizes)])
        return found


@lru_cache(1)
def worker_tokenizer(path: str, spaces_count: bool) -> CachedTokenizer:
    """The tokenizer of this Python process, which keeps its words from one task to the next."""
    return CachedTokenizer(path, spaces_count)
