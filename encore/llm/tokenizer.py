"""Byte-pair encoding and decoding with a SentencePiece vocabulary.

For each prefix of a word, the table holds the last token of that prefix's encoding, which is unique:
of the vocabulary's tokens that end there (found by an Aho-Corasick automaton), it is the one that may
follow the last token of what comes before it. Two tokens may follow each other if no merge across their
border would have come before the merges that made them. Reading the table from the end recovers the ids.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Memory in bytes for encoded stretches of text that a process remembers before it starts anew, what Python needs for
#: each besides its characters and ids, and the length from which none is remembered: few of those come again.
REMEMBERED, ENTRY, LONGEST = 100_000_000, 180, 100


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``kinds`` has n (normal), b (a byte) or c (control or unknown)."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str
    begin: int
    end: int


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece BPE model; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.

    Only the caller reads the file; tasks get the vocabulary from Spark.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    ids = range(model.get_piece_size())
    kinds = "".join(
        "b" if model.is_byte(i) else "c" if model.is_control(i) or model.is_unknown(i) else "n" for i in ids
    )
    return Vocabulary(
        tuple(model.id_to_piece(i) for i in ids),
        tuple(model.get_score(i) for i in ids),
        kinds,
        model.bos_id(),
        model.eos_id(),
    )


def _stretches(pieces: Iterable[str]) -> re.Pattern:
    """Cuts text where no piece reaches across, so that words are encoded, and remembered, one by one.

    That is before blanks, around line feeds if no longer piece has one, and before full stops and commas
    after any character that no piece has there.
    """
    longer = [piece for piece in pieces if len(piece) > 1]
    feed = "" if any("\n" in piece for piece in longer) else "\n"
    before = {a for piece in longer for a, b in zip(piece, piece[1:], strict=False) if b in ".," and a not in f".,{SPACE}"}
    word = f"[^ {feed}.,]*"
    joined = f"(?:(?<=[{re.escape(''.join(sorted(before)))}])[.,]+{word})*" if before else ""
    return re.compile(f" *(?=[^ {feed}])[.,]*{word}{joined}| +" + ("|\\n" if feed else ""))


class PrefixTable:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        normal = [i for i, kind in enumerate(vocabulary.kinds) if kind == "n"]
        self._ids = {vocabulary.pieces[i]: i for i in normal}
        self._scores = vocabulary.scores
        self._pieces = vocabulary.pieces
        self._bytes = {int(vocabulary.pieces[i][3:5], 16): i for i, k in enumerate(vocabulary.kinds) if k == "b"}
        self._frame = vocabulary.begin, vocabulary.end
        self._unknown = vocabulary.kinds.index("c")
        if any(re.search(f"[^{SPACE}]{SPACE}|{SPACE}{SPACE}+[^{SPACE}]", piece) for piece in self._ids):
            raise ValueError("words can't be encoded apart: a piece spans the blank between them")
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            if piece.strip(SPACE) or len(piece) == 1:
                self._automaton.add_word(piece, (len(piece), i))
        self._automaton.make_automaton()
        self._stretches = _stretches(self._ids)
        self._follows: dict[int, bool] = {}
        self._lengths = [len(piece) for piece in vocabulary.pieces]
        self._packed = [i.to_bytes(4, "little") for i in range(len(vocabulary.pieces))]
        self._made_of: dict[int, tuple[int, int] | bool | None] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # what was remembered before, so that frequent words stay
        self._held = 0  # bytes that the known stretches take
        self._out = [
            b"" if kind == "c" else bytes([int(piece[3:5], 16)]) if kind == "b" else piece.replace(SPACE, " ").encode()
            for piece, kind in zip(vocabulary.pieces, vocabulary.kinds, strict=True)
        ]

    def merge(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Merge neighbours, the best score first, of equal ones the leftmost, until no pair is a piece.

        Returns the parts that are left and the two that were merged last.
        """
        latest = ("", "")
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(parts)
            if j < len(parts) and (both := parts[i] + parts[j]) in self._ids:
                heapq.heappush(heap, (-self._scores[self._ids[both]], i, j, both))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, j, both = heapq.heappop(heap)
            if parts[i] is None or parts[j] is None or parts[i] + parts[j] != both or after[i] != j:
                continue
            latest = parts[i], parts[j]
            parts[i], parts[j] = both, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [part for part in parts if part is not None], latest

    def _halves(self, token: int) -> tuple[int, int] | bool | None:
        """The two tokens whose merge makes a token; None for one character, False if none does."""
        if token not in self._made_of:
            text = self._pieces[token]
            parts, latest = self.merge(text)
            self._made_of[token] = (
                None if len(text) == 1 else tuple(self._ids[part] for part in latest) if len(parts) == 1 else False
            )
        return self._made_of[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` is a token of its own after ``left``, or after a character without piece (-1)."""
        return self._halves(right) is not False and (left < 0 or self._border_holds(left, right))

    def _border_holds(self, left: int, right: int) -> bool:
        """Go back in time from both tokens, the later merge first, and look for a merge that crosses the border."""
        pieces, scores = self._pieces, self._scores
        lowest, left_wins = -math.inf, False  # a crossing merge of a better score would have come first
        while True:
            crossing = self._ids.get(pieces[left] + pieces[right])
            if crossing is not None and (scores[crossing] > lowest or left_wins and scores[crossing] == lowest):
                return False
            halves = self._halves(left), self._halves(right)
            if halves[1] and (not halves[0] or scores[right] <= scores[left]):
                lowest, left_wins, right = scores[right], True, halves[1][0]
            elif halves[0]:
                lowest, left_wins, left = scores[left], False, halves[0][1]
            else:
                return True

    def _word(self, word: str) -> list[int]:
        """Ids of a word; the prefix table's last tokens are read backwards."""
        last = [-1] * (len(word) + 1)  # -1: the prefix is empty or ends in a character without piece
        follows, n = self._follows, len(self._pieces)
        for end, (length, token) in self._automaton.iter(word):
            if last[end + 1] < 0:
                left = last[end + 1 - length]
                fits = follows.get(left * n + token)
                if fits is None:
                    fits = follows[left * n + token] = self._may_follow(left, token)
                if fits:
                    last[end + 1] = token
        ids: list[int] = []
        at = len(word)
        while at:
            token = last[at]
            if token < 0:
                at -= 1
                ids += [self._bytes.get(byte, self._unknown) for byte in reversed(word[at].encode())]
            else:
                ids.append(token)
                at -= self._lengths[token]
        ids.reverse()
        return ids

    def _stretch(self, stretch: str) -> bytes:
        """Packed ids of a run of blanks with the word after it."""
        word = stretch.lstrip(" ")
        blanks = len(stretch) - len(word)
        tokens = self._word(SPACE + word if blanks else word) if word else []
        if blanks > 1 or not word:
            # Pieces of several blanks merge last, so they get the blanks that the word leaves over.
            if tokens and tokens[0] == self._ids.get(SPACE):
                tokens = tokens[1:]
            elif word:
                blanks -= 1
            tokens = [self._ids[part] for part in self.merge(SPACE * blanks)[0]] + tokens
        return b"".join([self._packed[token] for token in tokens])

    def encode(self, text: str) -> bytes:
        """Ids with begin and end, each as four bytes, the lowest first."""
        if self._held > REMEMBERED:
            self._known, self._older, self._held = {}, self._known, 0
        known = self._known
        begin, end = (self._packed[i] for i in self._frame)
        if not text:
            return begin + end
        stretches = self._stretches.findall(" " + text.replace(SPACE, " "))
        out = list(map(known.get, stretches))
        if None in out:
            for i, ids in enumerate(out):
                if ids is None:
                    stretch = stretches[i]
                    ids = known.get(stretch) or self._older.get(stretch) or self._stretch(stretch)
                    if len(stretch) < LONGEST and stretch not in known:
                        known[stretch] = ids
                        self._held += ENTRY + 4 * len(stretch) + len(ids)
                    out[i] = ids
        return begin + b"".join(out) + end

    def decode(self, ids: bytes) -> str:
        """Text of packed ids, without the blank that encoding puts first."""
        text = b"".join(map(self._out.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", errors="replace")


_tables: dict[int, PrefixTable] = {}


class Tokenizer:
    """Column functions for one vocabulary, which Spark sends to each executor once."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._sent = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: str | Column) -> Column:
        """Ids of each whole text with begin and end, packed as little-endian unsigned 32-bit integers.

        A null or empty text has just these two.
        """
        sent = self._sent

        def run(texts: pa.Array) -> pa.Array:
            table = _table(sent)
            return pa.array((table.encode(text or "") for text in _values(texts)), pa.binary())

        return F.arrow_udf(run, "binary")(text)

    def decode(self, ids: str | Column) -> Column:
        """Text of packed ids; null for null."""
        sent = self._sent

        def run(packed: pa.Array) -> pa.Array:
            table = _table(sent)
            return pa.array((None if x is None else table.decode(x) for x in _values(packed)), pa.string())

        return F.arrow_udf(run, "string")(ids)


def _table(sent) -> PrefixTable:
    """The table of a broadcast vocabulary, built once per Python process."""
    vocabulary = sent.value
    if id(vocabulary) not in _tables:
        _tables.clear()
        _tables[id(vocabulary)] = PrefixTable(vocabulary)
    return _tables[id(vocabulary)]


def _values(array: pa.Array) -> Iterator:
    return (value.as_py() for value in array)


def unpacked(ids: str | Column) -> Column:
    """Packed ids as an array of integers."""

    def run(packed: pa.Array) -> pa.Array:
        return pa.array(
            [None if x is None else np.frombuffer(x, dtype="<u4").astype(np.int32) for x in packed.to_pylist()],
            pa.list_(pa.int32()),
        )

    return F.arrow_udf(run, "array<int>")(ids)
