"""Texts as sets of hashed terms, the input of the linear and pairwise classifiers."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

from auditline.llm.word_memory import take_over

BUCKETS = 1 << 20
WORDS_KEPT = 400_000
LONGEST_KEPT = 64

_LETTERS = re.compile(r"[^\W\d_]+")
_REPEATS = re.compile(r"(.)\1+", re.S)


def outline(word: str) -> str:
    """How a word is written, without its letters: ``a`` lower case, ``A`` upper case,
    ``Aa`` capitalised, ``0`` digits; other characters stay, runs count once."""

    def letters(match: re.Match) -> str:
        run = match[0]
        if run.islower():
            return "a"
        if run.isupper():
            return "A"
        return "Aa" if run[1:].islower() else "aA"

    return _REPEATS.sub(r"\1", re.sub(r"\d+", "0", _LETTERS.sub(letters, word)))


class WordTerms(dict):
    """Remembers the term hashes of words as bytes; starts anew when full, so memory stays bounded."""

    def __init__(self, terms):
        super().__init__()
        self._terms = terms

    def __missing__(self, word: str) -> bytes:
        packed = b"".join(crc32(term.encode("utf-8", "replace")).to_bytes(4, "little") for term in self._terms(word))
        if len(word) <= LONGEST_KEPT:
            take_over(self)
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = packed
        return packed

    def rows(self, text: str | None, width: int) -> np.ndarray:
        """One row of ``width`` hashes per word of the text, in order."""
        packed = b"".join(map(self.__getitem__, (text or "").split()))
        return np.frombuffer(packed, np.uint32).reshape(-1, width)


def writing_terms(word: str) -> tuple[str, str]:
    """The word itself and its outline."""
    return word, "outline " + outline(word)


def stem_terms(word: str) -> tuple[str, str, str]:
    """The lower-case word without outer punctuation, and its first five and four characters,
    which inflected and compound forms share."""
    word = word.lower().strip(".,;:!?\"'()[]*-|") or word
    return word, "5 " + word[:5], "4 " + word[:4]


_writing = WordTerms(writing_terms)
_stems = WordTerms(stem_terms)
_REPEATED = np.uint32(crc32(b"repeats the word before"))


def writing_indicators(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of the words and of runs of one, two and three word outlines.

    A word that repeats the one before it has an outline of its own, so that repetition shows
    whatever the word is. Empty and null texts have no buckets.
    """
    rows = _writing.rows(text, 2)
    words, outlines = rows[:, 0], rows[:, 1].copy()
    outlines[1:][words[1:] == words[:-1]] = _REPEATED
    pairs = outlines[:-1] * np.uint32(0x9E3779B1) + outlines[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA77) + outlines[2:]
    return np.unique(np.concatenate([words, outlines, pairs, triples]) % np.uint32(BUCKETS))


def stem_indicators(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of the words and word beginnings of a text."""
    return np.unique(_stems.rows(text, 3) % np.uint32(BUCKETS))
