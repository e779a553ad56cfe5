"""Whole-text encoding with a `tokenizers` vocabulary, fast on natural text.

A byte pair encoder splits a text into words first and never joins across
them, so the ids of a text are the ids of its words in order. Each Python worker
remembers the ids of the words it has met and calls the tokenizer for new ones.
"""

from __future__ import annotations

import json
import re
import struct

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from auditline.llm.word_memory import take_over

WORDS_KEPT = 700_000
LONGEST_KEPT = 64

_SPACE_RUN = re.compile(r"\s\s")
_WORD_START = re.compile(r" (?=\S)")
# letters or digits, then the rest of the word from its first ASCII punctuation mark
PUNCTUATED = re.compile(r"([^\W_]+)([!-/:-@\[-`{-~].*)", re.S)

# How byte-level vocabularies part a text into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Up to here every letter is its own normal form.
LATIN_END = "\u0250"

_encoders: dict[int, WordEncoder] = {}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [value for value in range(256) if value not in printable]
    return {chr(value): value for value in printable} | {chr(256 + i): value for i, value in enumerate(others)}


def byte_encoding(spec: str, pattern: str = WORD_PATTERN) -> tuple[tiktoken.Encoding, list[bytes]]:
    """An encoder with the vocabulary of a byte-level `tokenizers` file, and the bytes of each id.

    Ids must follow the order of merging, as the encoder merges the lowest id first. A mark for
    word ends, if the vocabulary has one, becomes a line break. Special tokens have no bytes
    here, so their strings are ordinary text.
    """
    settings, letters = json.loads(spec), byte_letters()
    model, special = settings["model"], {token["content"] for token in settings["added_tokens"]}
    mark = model.get("end_of_word_suffix") or None
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    ranks = {}
    for token, i in model["vocab"].items():
        plain = token.removesuffix(mark) if mark else token
        if token not in special:
            ranks[bytes(letters[c] for c in plain) + b"\n" * (plain != token)] = i
    if not all(bytes([value]) in ranks for value in range(256)):
        raise ValueError("this vocabulary lacks some bytes")
    texts = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        texts[i] = token
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), texts


class WordEncoder(dict):
    """Maps a word to its ids after a space, or after its own line break, as 32-bit little-endian integers.

    Words part before punctuation, so a word is looked up without the marks that follow it.

    At most ``WORDS_KEPT`` short words are kept; when the table is full it starts
    anew, so memory stays bounded on any input. Strings of special tokens inside a
    text are ordinary text.
    """

    def __init__(self, spec: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.model._resize_cache(0)  # words come here once; the library's own cache only costs time
        self._marks: dict[str, bytes] = {}
        settings = json.loads(spec)
        splitter = settings["pre_tokenizer"]
        # a vocabulary of bytes alone has a faster encoder with the same ids
        plain = settings["normalizer"] is None and splitter["type"] == "ByteLevel" and splitter["use_regex"]
        self._bytes = byte_encoding(spec)[0] if plain and not splitter["add_prefix_space"] else None
        # one that puts letters in lower case and marks word ends has one for single words
        self._drops_space = self._ids("\nA b") == self._ids(" A b") == self._ids("a  b")
        marked = self._drops_space and settings["model"].get("end_of_word_suffix")
        self._words = byte_encoding(spec, r"[\s\S]+")[0] if marked else None

    def _ids(self, text: str) -> bytes:
        ids = self._bytes.encode_ordinary(text) if self._bytes else self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _after_word(self, marks: str) -> bytes:
        ids = self._marks.get(marks)
        if ids is None:
            ids = self._ids(marks)
            if len(marks) <= 3:
                self._marks[marks] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if self._bytes:
            ids = self._ids(word if word.startswith("\n") else " " + word)
        elif self._words and word.isalpha() and max(word) < LATIN_END and len(lower := word.lower()) == len(word):
            found = self._words.encode_ordinary(lower + "\n")
            ids = struct.pack(f"<{len(found)}I", *found)
        elif self._drops_space and len(word) > 1 and word[0] == "\n":
            ids = self[word[1:]]
        else:
            parts = PUNCTUATED.fullmatch(word)
            if parts and parts[1].lower().isalnum():  # a letter that becomes two in lower case could join the marks
                ids = self[parts[1]] + self._after_word(parts[2])
            else:
                ids = self._ids(word if word.startswith("\n") else " " + word)
        if len(word) <= LONGEST_KEPT:
            take_over(self)
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, four bytes each; no ids for null or empty text."""
        if not text:
            return b""
        if _SPACE_RUN.search(text):
            # runs of white space stay whole: only a space before a non-space starts a word
            first, *words = _WORD_START.split(text)
            return self._ids(first) + b"".join(self._ids(" " + word) for word in words)
        first, *words = text.replace("\n", " \n").split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file on the driver and send it to the executors, which need no copy of it.

    Its size is that of the vocabulary, whatever the corpus.
    """
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder_of(shared: Broadcast) -> WordEncoder:
    """The worker's encoder for a shared tokenizer, kept between tasks."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(shared.value)
    return _encoders[key]
