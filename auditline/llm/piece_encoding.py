"""SentencePiece ids of whole texts by a streaming Viterbi pass, and the texts of ids.

The vocabularies handled merge pairs of pieces, best score first. Such an encoding has a
property that makes a search by backpointers exact: each beginning of a text ends in one
certain piece, the one that would stay apart from the piece before it. So one backpointer per
position is enough, and a piece is at most as long as the longest in the vocabulary. The pass
keeps that window only: as soon as all pointers in it lead back to one boundary, the ids before
the boundary are final and are given out, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from auditline.llm.tokenizers import PUNCTUATED

SPACE = "▁"
WORDS_KEPT = 400_000
PAIRS_KEPT = 1_000_000
MARKS_KEPT = 20_000
BEGINNINGS_KEPT = 200_000
BEGINNING_LETTERS = 7
LONGEST_KEPT = 64
ROWS_AT_ONCE = 256
NO_PIECE = float("-inf")

_encoders: dict[int, PieceEncoder] = {}


def merges_pairs(scores: Iterable[float]) -> bool:
    """Whether a vocabulary's scores say in which order to merge pairs: whole numbers, none above 0.

    Models that weigh cuts against each other score pieces by the logarithm of how often they occur.
    """
    return all(score <= 0 and score == int(score) for score in scores)


class PieceEncoder(dict):
    """Encodes and decodes with one model, remembering the ids of the words it has met.

    Words and pairs are kept up to a fixed number, so memory is bounded on any input.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=model)
        size = self._model.vocab_size()
        names = [self._model.id_to_piece(i) for i in range(size)]
        special = [
            self._model.is_control(i) or self._model.is_unknown(i) or self._model.is_byte(i) or self._model.is_unused(i)
            for i in range(size)
        ]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self._scores = {name: self._model.get_score(i) for name, i in self.ids.items()}
        if not merges_pairs(self._scores.values()):
            raise ValueError("this model weighs whole cuts of a text; only those that merge pairs are handled")
        self._bytes = {int(names[i][3:5], 16): i for i in range(size) if self._model.is_byte(i)}
        self._unknown = self._model.unk_id()
        self._packed_ids = {name: i.to_bytes(4, "little") for name, i in self.ids.items()}
        # every ending of a piece, and whether it is a piece itself
        self._endings = {name[i:]: name[i:] in self.ids for name in self.ids for i in range(len(name))}
        self.longest = max(map(len, self.ids), default=1)
        self._texts = [b"" if special[i] else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for value, i in self._bytes.items():
            self._texts[i] = bytes([value])
        self._apart: dict[tuple[str, str], bool] = {}
        self._marks: dict[str, bytes] = {}
        self._begun: dict[str, str] = {}
        # letters that stand side by side in no piece always part
        self._neighbours = {name[i : i + 2] for name in self.ids for i in range(len(name) - 1)}
        # where no piece holds a space or line break after its first letter, words never join
        self._by_word = not any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.ids)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging neighbours: highest score first, then leftmost."""
        parts, score = list(text), self._scores.get
        scores = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NO_PIECE:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are still these two after all merges.

        With nothing to the left, whether merging the letters of ``right`` gives ``right``.
        """
        apart = self._apart.get((left, right))
        if apart is None:
            if len(self._apart) >= PAIRS_KEPT:
                self._apart.clear()
            wanted = [left, right] if left else [right]
            apart = (not left or left + right not in self.ids) and self.merged(left + right) == wanted
            self._apart[left, right] = apart
        return apart

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text in order, each given out as soon as it is final.

        ``last`` maps each end in the window to its piece; the piece's start is the backpointer.
        Words share beginnings, whose last pieces are remembered.
        """
        endings, apart, begun = self._endings, self._apart, self._begun
        longest, done, last = self.longest, 0, {0: ""}
        for end in range(1, len(text) + 1):
            if end <= BEGINNING_LETTERS and (piece := begun.get(text[:end])):
                last[end] = piece
            else:
                for start in range(end - 1, (done if end - done < longest else end - longest) - 1, -1):
                    piece = text[start:end]
                    whole = endings.get(piece, start == end - 1 or None)
                    if whole is None:
                        break  # no piece ends like this, so no longer one does
                    if (whole or start == end - 1) and start in last:
                        pair = last[start], piece
                        fits = apart.get(pair)
                        if self.stay_apart(*pair) if fits is None else fits:
                            last[end] = piece
                            break
                if end <= BEGINNING_LETTERS and end in last and len(begun) < BEGINNINGS_KEPT:
                    begun[text[:end]] = last[end]
            if end == len(text):
                met = end
            elif end - done >= 2 * longest:
                # later pieces can start at any end in the window; follow the pointers until they meet
                live = {e for e in last if e >= max(done, end + 1 - longest)}
                while len(live) > 1:
                    furthest = max(live)
                    live.remove(furthest)
                    live.add(max(done, furthest - len(last[furthest])))
                met = live.pop()
            else:
                continue
            final, at = [], met
            while at > done:
                final.append(last[at])
                at -= len(last[at])
            yield from reversed(final)
            last = {e: piece for e, piece in last.items() if e >= met}
            done = met

    def _spelled(self, letter: str) -> bytes:
        """Ids of a letter that is no piece: those of its bytes, or the unknown one."""
        ids = [self._bytes[value] for value in letter.encode("utf-8", "replace")] if self._bytes else [self._unknown]
        return np.array(ids, "<i4").tobytes()

    def _packed(self, text: str) -> bytes:
        ids = self._packed_ids
        return b"".join([ids[piece] if piece in ids else self._spelled(piece) for piece in self.pieces(text)])

    def _after_word(self, marks: str) -> bytes:
        ids = self._marks.get(marks)
        if ids is None:
            ids = self._packed(marks)
            if len(marks) <= LONGEST_KEPT and len(self._marks) < MARKS_KEPT:
                self._marks[marks] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        parts = PUNCTUATED.fullmatch(word)
        if parts and parts[1][-1] + parts[2][0] not in self._neighbours:
            return self[parts[1]] + self._after_word(parts[2])
        packed = self._packed(word if word.startswith("\n") else SPACE + word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text, without begin or end marks; none for null and empty texts."""
        text = self._model.normalize(text or "")
        if not self._by_word or SPACE * 2 in text or SPACE + "\n" in text:
            return np.frombuffer(self._packed(text), "<i4")
        first, *words = text.replace("\n", SPACE + "\n").split(SPACE)
        return np.frombuffer((self._packed(first) if first else b"") + b"".join(map(self.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, less the space that encoding puts in front."""
        return b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def share_piece_model(spark: SparkSession, path: str) -> Broadcast:
    """Read a model file on the driver and send it to the executors; its size is that of the vocabulary."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def piece_encoder(model: Broadcast) -> PieceEncoder:
    """The worker's encoder for a shared model, kept between tasks."""
    key = hash(model.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model.value)
    return _encoders[key]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so a task holds the strings and ids of few texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def encode_pieces(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text; null and empty texts have an empty list."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in small_batches(batches):
            rows = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(encode, "doc_id BIGINT, ids ARRAY<INT>")


def decode_pieces(encoded: DataFrame, model: Broadcast) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` the ids stand for; a null list gives an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in small_batches(batches):
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
            texts = [encoder.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id BIGINT, ids ARRAY<INT>, text STRING")
